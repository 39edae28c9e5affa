"""Label-table jobs: validation, the category lookup and the label CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgledger.operators import labels as lab
from msgledger.sources.csv_files import read_label_csv, write_csv
from msgledger.sources.tables import read_table
from msgledger.workspace import new_run_dir


def validate_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved label per cluster with its status; rejected rows are written aside."""
    labels = read_table(spark, data_dir, "cluster_labels")
    validated = lab.validate_labels(labels)
    lab.rejected_label_rows(labels, validated).write.parquet(
        f"{new_run_dir(spark, 'label_rejects')}/rejected")
    return validated


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster 0..9 to category, Unknown without a usable label."""
    return lab.category_lookup(spark, lab.validate_labels(read_table(spark, data_dir, "cluster_labels")))


def label_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label table written as headed CSV and read back with the fixed schema."""
    path = f"{new_run_dir(spark, 'label_csv')}/labels"
    write_csv(read_table(spark, data_dir, "cluster_labels").select("cluster", "label"), path)
    return read_label_csv(spark, path)


_RESOLVED = """
WITH t AS (SELECT cluster, nullif(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '') AS l FROM cluster_labels),
v AS (SELECT cluster, count(*) AS n_rows, count(DISTINCT l) AS n_labels, min(l) AS sole FROM t GROUP BY cluster)
"""

# The validated label table.
VALIDATED_LABELS_SQL = _RESOLVED + """
SELECT cluster,
       CASE WHEN cluster BETWEEN 0 AND 9 AND n_labels = 1 THEN sole END AS label,
       CASE WHEN cluster NOT BETWEEN 0 AND 9 THEN 'out_of_range' WHEN n_labels = 1 THEN 'ok'
            WHEN n_labels >= 2 THEN 'conflict' ELSE 'blank' END AS status,
       n_rows
FROM v
"""

# Cluster 0..9 to category.
CATEGORY_LOOKUP_SQL = _RESOLVED + """
SELECT CAST(c.cluster AS INTEGER) AS cluster, coalesce(v.sole, 'Unknown') AS category
FROM range(10) AS c(cluster)
LEFT JOIN v ON v.cluster = c.cluster AND v.n_labels = 1
"""

# The label table after a CSV round trip: empty labels read back as null.
LABEL_ROUNDTRIP_SQL = """
SELECT cluster, nullif(label, '') AS label FROM cluster_labels
"""
