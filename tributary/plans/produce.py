"""Producer jobs: encode source tables as topic records.

* ``produce_sensor_readings``   framed Protobuf SensorReading keyed by device, appended with offsets
* ``produce_person_records``    latest state per person as framed Protobuf Person v2
* ``produce_json_people``       bare JSON name and age with counter keys ``key-N``
* ``produce_user_json_schema``  person-json users framed with the User JSON schema
* ``produce_avro_records``      framed Avro Record (name, age) under its record-name subject
* ``produce_string_records``    templated UTF-8 text values, age as text
* ``produce_mixed_records``     Person and Address multiplexed in one topic
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import ENVELOPE_COLUMNS, HEADERS, read_log, read_table
from tributary.functions import avro, protobuf
from tributary.functions import headers as hdr
from tributary.functions.frame import INDEX_LONG, frame
from tributary.functions.partitioning import crc32_partition, spread_partition
from tributary.operators import ordering
from tributary.plans.codec import nanos_to_timestamp
from tributary.plans.common import catalog, topic_records
from tributary.plans.documents import json_documents
from tributary.session import run_dir
from tributary.sinks import topic as topic_sink

PARTITIONS = 4


def subject_id(catalog_df: DataFrame, subject: str, version: int | None = None) -> Column:
    """The schema id of a subject's newest (or given) version, as a scalar subquery column."""
    rows = catalog_df.where(F.col("subject") == subject)
    if version is not None:
        return rows.where(F.col("version") == version).agg(F.max("schema_id")).scalar()
    return rows.agg(F.max_by("schema_id", "version")).scalar()


def latest_people(people: DataFrame) -> DataFrame:
    """One row per person: the one with the greatest ``updated_ts`` (tied rows are repeats)."""
    rest = [c for c in people.columns if c not in ("person_id", "updated_ts")]
    newest = people.groupBy("person_id").agg(F.max_by(F.struct("updated_ts", *rest), "updated_ts").alias("_r"))
    return newest.select("person_id", "_r.*")


def sensor_records(readings: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Framed, keyed and partitioned SensorReading records, still without offsets."""
    device_id = F.col("device.deviceID")
    key = F.when(F.col("device").isNotNull() & (device_id != ""), F.encode(device_id, "UTF-8"))
    payload = protobuf.encode(F.struct("device", "dateTime", "reading"), protobuf.SENSOR_READING)
    return readings.select(
        "reading_id",
        key.alias("key"),
        frame(payload, subject_id(catalog_df, "sensor-readings-value"), INDEX_LONG).alias("value"),
        F.lit("sensor-readings").alias("topic"),
        F.coalesce(crc32_partition(key, PARTITIONS), spread_partition(PARTITIONS, "reading_id")).alias("partition"),
        F.when(F.col("dateTime") != 0, nanos_to_timestamp(F.col("dateTime"))).alias("timestamp"),
        F.array(hdr.header(hdr.CONTENT_TYPE, F.encode(F.lit("application/x-protobuf"), "UTF-8")))
        .cast(HEADERS)
        .alias("headers"),
    )


def produce_sensor_readings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Encode sensor_readings as framed Protobuf records and append them to topic sensor-readings.

    Returns what was appended; a reading that the folder holds already is left out.
    """
    readings = read_table(spark, data_dir, "sensor_readings").dropDuplicates(["reading_id"])
    records = sensor_records(readings, catalog(spark, data_dir))
    log = read_log(spark, data_dir).where(F.col("topic") == "sensor-readings")
    placed = topic_sink.append_new(records, target or run_dir(spark, "topics"), "reading_id", log=log)
    return placed.select(*ENVELOPE_COLUMNS)


def produce_person_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Encode each person's latest state as framed Protobuf Person v2 and append it to topic person-proto.

    Returns what was appended; a state (person and ``updated_ts``) that the folder holds already is left out.
    """
    people = latest_people(read_table(spark, data_dir, "people"))
    key = F.encode(F.col("person_id").cast("string"), "UTF-8")
    payload = protobuf.encode(
        F.struct("name", "age", "address", "code_postal", "firstname", "mytest"), protobuf.PERSON_V2
    )
    records = people.select(
        "person_id",
        key.alias("key"),
        frame(payload, subject_id(catalog(spark, data_dir), "person-proto-value", 2), INDEX_LONG).alias("value"),
        F.lit("person-proto").alias("topic"),
        crc32_partition(key, PARTITIONS).alias("partition"),
        F.col("updated_ts").alias("timestamp"),
        F.lit(None).cast(HEADERS).alias("headers"),
    )
    log = read_log(spark, data_dir).where(F.col("topic") == "person-proto")
    placed = topic_sink.append_new(records, target or run_dir(spark, "topics"), "person_id", log=log, changing=True)
    return placed.select(*ENVELOPE_COLUMNS)


def json_number(x: Column) -> Column:
    """A float as a JSON number: whole values without a fraction, NaN (and infinities) as null."""
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    # Beyond 1e38 a decimal can't hold the value.
    whole = finite & (F.abs(x) < F.lit(1e38)) & (x == F.rint(x))
    return (
        F.when(x.isNull() | ~finite, F.lit("null"))
        .when(whole, F.when(whole, x).cast("double").cast("decimal(38, 0)").cast("string"))
        .otherwise(x.cast("string"))
    )


def json_string(s: Column) -> Column:
    """A string as a JSON string literal (null as ``null``)."""
    wrapped = F.to_json(F.struct(s.alias("s")))
    return F.when(s.isNull(), F.lit("null")).otherwise(F.regexp_extract(wrapped, r'(?s)^\{"s":(.*)\}$', 1))


def produce_json_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People as bare JSON name and age values with counter keys key-N."""
    people = read_table(spark, data_dir, "people").withColumn("topic", F.lit("person-json"))
    numbered = ordering.row_number_in_scope(
        people,
        ["topic"],
        [F.col("person_id"), F.col("updated_ts"), F.col("name"), F.col("age")],
        ordering.number_bucket(F.col("person_id"), ordering.OFFSET_BUCKET),
        "n",
    )
    key = F.concat(F.lit("key-"), F.col("n").cast("string"))
    value = F.concat(F.lit('{"name":'), json_string(F.col("name")), F.lit(',"age":'), json_number(F.col("age")), F.lit("}"))
    return numbered.select(
        "n",
        key.alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        crc32_partition(F.encode(key, "UTF-8"), PARTITIONS).alias("partition"),
    )


def produce_user_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users decoded from person-json (name, age as favorite_number) framed with the User schema id."""
    docs = json_documents(topic_records(spark, data_dir, ["person-json"], ["key", "value"])).where(
        F.col("error").isNull()
    )
    number = F.when(F.col("age") == F.floor(F.col("age")), F.col("age").try_cast("bigint"))
    user = F.to_json(F.struct(F.col("name").alias("name"), number.alias("favorite_number")))
    value = frame(F.encode(user, "UTF-8"), subject_id(catalog(spark, data_dir), "user-json-schema-value"), None)
    return docs.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.encode(F.col("name"), "UTF-8").alias("key"),
        value.alias("value"),
        F.lit("user-json-schema").alias("topic"),
    )


def produce_avro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's latest state as a framed Avro Record (name, age)."""
    people = latest_people(read_table(spark, data_dir, "people"))
    age = F.when(~F.isnan("age"), F.col("age").try_cast("bigint"))
    kept = people.withColumn("_age", age).where(F.col("name").isNotNull() & F.col("_age").isNotNull())
    payload = avro.encode(F.struct(F.col("name"), F.col("_age").alias("age")), avro.RECORD)
    return kept.select(
        "person_id", frame(payload, subject_id(catalog(spark, data_dir), "demo.avro.Record"), None).alias("value")
    )


def age_text(age: Column) -> Column:
    """An age as template text: truncated toward zero, 'NaN' for NaN."""
    return (
        F.when(age.isNull(), F.lit("null"))
        .when(F.isnan(age), F.lit("NaN"))
        .otherwise(F.coalesce(age.try_cast("bigint").cast("string"), age.cast("string")))
    )


def produce_string_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rendered as templated UTF-8 text values, age as text."""
    people = read_table(spark, data_dir, "people").where(F.col("name").isNotNull())
    value = F.concat(F.lit('{"name": "'), F.col("name"), F.lit('", "age": "'), age_text(F.col("age")), F.lit('"}'))
    return people.select("person_id", "updated_ts", F.encode(value, "UTF-8").alias("value"))


def produce_mixed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person and Address records multiplexed in one topic, each with its own schema id."""
    people = latest_people(read_table(spark, data_dir, "people"))
    cat = catalog(spark, data_dir)
    person = people.select(
        "person_id",
        F.lit("demo.domain.v1.Person").alias("record_name"),
        frame(
            protobuf.encode(F.struct("name", "age"), protobuf.PERSON_SHORT),
            subject_id(cat, "demo.domain.v1.Person"),
            INDEX_LONG,
        ).alias("value"),
    )
    address = people.select(
        "person_id",
        F.lit("demo.domain.v1.Address").alias("record_name"),
        frame(
            protobuf.encode(
                F.struct(F.col("address").alias("street"), F.lit(None).cast("string").alias("city")), protobuf.ADDRESS
            ),
            subject_id(cat, "demo.domain.v1.Address"),
            INDEX_LONG,
        ).alias("value"),
    )
    return person.unionByName(address).select(
        "person_id", "record_name", F.lit("mixed-records").alias("topic"), "value"
    )



# Reference SQL (DuckDB) for the jobs above whose result plain SQL can state.

PRODUCE_STRING_RECORDS_SQL = """
SELECT person_id, updated_ts AT TIME ZONE 'UTC' AS updated_ts,
       encode('{"name": "' || name || '", "age": "' ||
              CASE WHEN age IS NULL THEN 'null' WHEN isnan(age) THEN 'NaN' ELSE trunc(age)::BIGINT::VARCHAR END
              || '"}') AS value
FROM people WHERE name IS NOT NULL
"""
