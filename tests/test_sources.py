"""Sources: landed files, topic selection, offsets, and reader options."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tributary.sinks.documents import mongodb_options, with_document_id
from tributary.sources.ingest import bodies_as_records, read_landed_files, words_as_records
from tributary.sources.topics import kafka_options, read_from_offsets, read_topics, topic_selector


def test_landed_files_become_keyless_records(spark):
    folder = tempfile.mkdtemp(prefix="tributary-landed-")
    # Made-up request bodies for the test: text and binary junk (zero-byte files are not listed by Spark).
    bodies = {"a.req": b"hello world", "b.req": b"\xff\xfe\x00junk", "c.txt": b"not a request"}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    landed = read_landed_files(spark, folder, "*.req").withColumn("request", F.col("path"))
    records = bodies_as_records(landed, "raw-ingest", 4, "request").collect()
    assert sorted(bytes(r.value) for r in records) == sorted(v for k, v in bodies.items() if k.endswith(".req"))
    assert all(r.key is None and r.topic == "raw-ingest" and 0 <= r.partition < 4 for r in records)
    words = words_as_records(spark.createDataFrame([("a  b\tc",), ("",)], "value string")).collect()
    assert sorted(bytes(w.value) for w in words) == [b"a", b"b", b"c"]


def test_topic_selection_and_offsets(spark):
    rows = [("person-json", 0, 0), ("mixed-avro", 0, 1), ("mixed-records", 1, 5), ("xmixed-a", 0, 0), ("MIXED-b", 0, 0),
            ("person-json", 0, 0)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long")
    picked = sorted({r.topic for r in log.where(topic_selector(["person-json", "^mixed-.*", "none"])).collect()})
    assert picked == ["mixed-avro", "mixed-records", "person-json"]
    env = log.select(
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), "topic", "partition",
        "offset", F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
    assert read_topics(env, ["person-json"]).count() == 1
    assert read_topics(env, ["person-json"], "latest").count() == 0
    starts = spark.createDataFrame([("mixed-records", 1, 6)], "topic string, partition int, start long")
    kept = {(r.topic, r.offset) for r in read_from_offsets(log, starts).collect()}
    assert ("mixed-records", 5) not in kept and ("mixed-avro", 1) in kept


def test_reader_and_writer_options(spark):
    opts = kafka_options("broker:9092", ["myTopic", "^aRegex.*[Tt]opic"], "latest", {"security.protocol": "SSL"})
    assert opts["startingOffsets"] == "latest" and opts["kafka.security.protocol"] == "SSL"
    assert "subscribePattern" in opts and "myTopic" in opts["subscribePattern"]
    assert kafka_options("b", ["t1", "t2"])["subscribe"] == "t1,t2"
    docs = spark.createDataFrame([("t", 1, 7)], "topic string, partition int, offset long")
    assert with_document_id(docs).first()["_id"] == "t[1]@7"
    assert mongodb_options("mongodb://h", "db", "c")["operationType"] == "replace"


def test_keys_and_record_name_tagging(spark):
    import datetime as dt

    from tributary.functions.keys import constant_key, counter_key, entity_key
    from tributary.operators.schemas import tag_records
    from tributary.sinks.topic import kafka_writer_options

    df = spark.createDataFrame([(7, 1, "demo.domain.v1.Person"), (None, 2, "demo.domain.v1.Nothing")],
                               "id long, n long, record_name string")
    rows = df.select(entity_key("id").alias("e"), constant_key("banane").alias("c"), counter_key("n").alias("k")).collect()
    assert [bytes(r.e) if r.e is not None else None for r in rows] == [b"7", None]
    assert {bytes(r.c) for r in rows} == {b"banane"} and [bytes(r.k) for r in rows] == [b"key-1", b"key-2"]
    catalog = spark.createDataFrame(
        [(4, "demo.domain.v1.Person", 1, "PROTOBUF", "demo.domain.v1.Person", "", dt.datetime(2026, 1, 1)),
         (13, "demo.domain.v1.Person", 2, "PROTOBUF", "demo.domain.v1.Person", "", dt.datetime(2026, 1, 2))],
        "schema_id int, subject string, version int, schema_type string, record_name string, definition string, "
        "registered_ts timestamp",
    )
    tagged = {r.record_name: (r.schema_id, r.schema_version) for r in tag_records(df, catalog).collect()}
    assert tagged == {"demo.domain.v1.Person": (13, 2), "demo.domain.v1.Nothing": (None, None)}
    assert kafka_writer_options("b:9092")["kafka.acks"] == "all"
