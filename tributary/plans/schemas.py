"""Registry jobs: topic tagging, latest schema per subject, compatibility.

* ``tag_schema``                 each topic's latest ``<topic>-value`` schema id
* ``latest_schema_per_subject``  newest version, id, type and version count
* ``schema_compatibility``       each version against the previous one
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.envelope import read_log
from tributary.operators import schemas
from tributary.plans.common import catalog


def tag_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic with the latest schema id and version of its ``<topic>-value`` subject."""
    topics = read_log(spark, data_dir).select("topic").distinct()
    return schemas.tag_topics(topics, catalog(spark, data_dir))


def latest_schema_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's newest version, its id, type and record, and the version count."""
    return schemas.latest_per_subject(catalog(spark, data_dir))


def schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each schema version checked against the previous one: only added fields are compatible."""
    return schemas.compatibility(catalog(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above; tests compare each job with it.

TAG_SCHEMA_SQL = """
WITH t AS (SELECT DISTINCT topic FROM log_records),
l AS (SELECT subject, arg_max(schema_id, version) AS schema_id, max(version) AS version
      FROM schema_catalog GROUP BY subject)
SELECT t.topic, t.topic || '-value' AS subject, l.schema_id, l.version
FROM t LEFT JOIN l ON l.subject = t.topic || '-value'
"""

LATEST_SCHEMA_PER_SUBJECT_SQL = """
SELECT subject, max(version) AS latest_version, arg_max(schema_id, version) AS schema_id,
       arg_max(schema_type, version) AS schema_type, arg_max(record_name, version) AS record_name,
       count(*)::BIGINT AS versions
FROM schema_catalog GROUP BY subject
"""
