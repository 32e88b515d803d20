"""How ready each project of the catalog is for migration.

Eight categories start at 100 and lose points for what is hard to move.  Their
weighted total gives the grade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.functions import json_get
from flowprep.operators.reconcile import grade, risk_penalty
from flowprep.plans import catalog

#: Python code that depends on the old platform, with the points that it costs.
PYTHON_RISK_RULES = [
    ("folder", r"Folder\(", 10),
    ("api_client", "api_client", 15),
    ("subprocess", "subprocess", 15),
    ("saved_model", "saved_model", 20),
    ("custom_import", "import custom_", 25),
]

#: Connection types that the target reads directly, and those that need a copy first; others cost most.
DIRECT_CONNECTIONS = ["PostgreSQL", "Oracle", "SQLSERVER", "MySQL", "Azure", "Snowflake", "BigQuery"]
STAGED_CONNECTIONS = ["HDFS", "S3", "GCS", "MongoDB", "Elasticsearch", "Cassandra"]

#: Per cent of the total.
WEIGHTS = {"sql": 25, "python": 20, "visual": 10, "volume": 10, "connections": 10, "dependencies": 10, "plugins": 10,
           "scenarios": 5}


def _points(condition: Column, points: int) -> Column:
    """``points`` where the condition holds; 0 where it does not or is unknown."""
    return F.when(condition, points).otherwise(0)


def assess(assets: DataFrame) -> DataFrame:
    """One row per project: the score of each category, the weighted total and its grade.

    Everything follows from one aggregation by project, to which each asset
    brings a few numbers.  A category without assets keeps its 100 points.
    """
    payload, kind = F.col("payload"), F.col("type")
    setting = json_get(payload, "type")

    def of(asset_type: str, value: Column) -> Column:
        return F.when(kind == asset_type, value)

    triggers = F.from_json(json_get(payload, "triggers"), "array<struct<type: string>>")
    links = F.coalesce(F.size("depends_on"), F.lit(0))
    per_asset = assets.select(
        "project",
        of("recipe.sql", risk_penalty(payload)).alias("sql"),
        of("recipe.python", risk_penalty(payload, PYTHON_RISK_RULES, long_lines=None, case_insensitive=False)).alias("python"),
        of("recipe.visual", _points(setting.isin("split", "sample"), 30)).alias("visual"),
        of("dataset", _points(json_get(payload, "row_count").try_cast("double") > 10_000_000, 5)
           + _points(json_get(payload, "size_bytes").try_cast("double") > 1 << 30, 10)).alias("volume"),
        of("connection", F.when(setting.isin(DIRECT_CONNECTIONS), 0).when(setting.isin(STAGED_CONNECTIONS), 10)
           .otherwise(20)).alias("connections"),
        links.alias("links"), _points(F.array_contains("depends_on", F.col("asset_id")), 25).alias("loops"),
        _points(setting.startswith("custom"), 20).alias("custom_type"),
        _points(payload.contains("import custom_"), 20).alias("custom_code"),
        of("scenario", _points(F.json_array_length(json_get(payload, "steps")) > 10, 10)
           + _points(F.exists(triggers, lambda t: F.coalesce(t["type"] == "custom", F.lit(False))), 15)).alias("scenarios"))
    penalties = {
        "sql": F.avg("sql"), "python": F.avg("python"), "visual": F.avg("visual"),
        "volume": F.sum("volume") + _points(F.count("volume") > 50, 15),
        "connections": F.sum("connections"),
        "dependencies": F.sum("loops") + _points(F.max("links") > 10, 15) + _points(F.sum("links") > 100, 10),
        "plugins": F.sum(F.greatest("custom_type", "custom_code")),
        "scenarios": F.sum("scenarios"),
    }
    scores = per_asset.groupBy("project").agg(*[
        F.greatest(F.lit(0.0), 100.0 - F.coalesce(penalty, F.lit(0)).cast("double")).alias(name)
        for name, penalty in penalties.items()])
    total = sum((F.col(name) * weight for name, weight in WEIGHTS.items()), F.lit(0.0)) / 100
    return scores.withColumn("score", total).withColumn("grade", grade(F.col("score")))


def assess_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migration readiness of every project in the current catalog."""
    return assess(catalog.assets(spark, data_dir))


ASSESS_PROJECTS_SQL = f"""
WITH a AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS js, json_extract_string(js, '$.type') AS kind
    FROM (SELECT DISTINCT * FROM catalog_assets WHERE snapshot = 'current')),
p AS (
    SELECT project,
           AVG(10 * contains(payload, 'Folder(')::INT + 15 * contains(payload, 'api_client')::INT
               + 15 * contains(payload, 'subprocess')::INT + 20 * contains(payload, 'saved_model')::INT
               + 25 * contains(payload, 'import custom_')::INT) FILTER (type = 'recipe.python') AS python,
           30 * AVG(COALESCE(kind IN ('split', 'sample'), false)::INT) FILTER (type = 'recipe.visual') AS visual,
           SUM(5 * COALESCE(TRY_CAST(json_extract_string(js, '$.row_count') AS DOUBLE) > 10000000, false)::INT
               + 10 * COALESCE(TRY_CAST(json_extract_string(js, '$.size_bytes') AS DOUBLE) > 1073741824, false)::INT)
               FILTER (type = 'dataset') + CASE WHEN COUNT(*) FILTER (type = 'dataset') > 50 THEN 15 ELSE 0 END AS volume,
           SUM(CASE WHEN kind IN ('PostgreSQL', 'Oracle', 'SQLSERVER', 'MySQL', 'Azure', 'Snowflake', 'BigQuery') THEN 0
                    WHEN kind IN ('HDFS', 'S3', 'GCS', 'MongoDB', 'Elasticsearch', 'Cassandra') THEN 10 ELSE 20 END)
               FILTER (type = 'connection') AS connections,
           CASE WHEN MAX(len(depends_on)) > 10 THEN 15 ELSE 0 END + CASE WHEN SUM(len(depends_on)) > 100 THEN 10 ELSE 0 END
               + 25 * COUNT(*) FILTER (list_contains(depends_on, asset_id)) AS dependencies,
           20 * COUNT(*) FILTER (COALESCE(starts_with(kind, 'custom'), false)
                                 OR COALESCE(contains(payload, 'import custom_'), false)) AS plugins,
           SUM(10 * COALESCE(json_array_length(js, '$.steps') > 10, false)::INT
               + 15 * COALESCE(list_contains(json_extract_string(js, '$.triggers[*].type'), 'custom'), false)::INT)
               FILTER (type = 'scenario') AS scenarios
    FROM a GROUP BY project),
s AS (
    SELECT project, q.score AS sql, greatest(0.0, 100.0 - COALESCE(python, 0)) AS python,
           greatest(0.0, 100.0 - COALESCE(visual, 0)) AS visual, greatest(0.0, 100.0 - COALESCE(volume, 0)) AS volume,
           greatest(0.0, 100.0 - COALESCE(connections, 0)) AS connections, greatest(0.0, 100.0 - dependencies) AS dependencies,
           greatest(0.0, 100.0 - plugins) AS plugins, greatest(0.0, 100.0 - COALESCE(scenarios, 0)) AS scenarios
    FROM p JOIN ({catalog.PATTERN_SCORE_SQL}) q USING (project))
SELECT *, 0.25 * sql + 0.2 * python + 0.05 * scenarios
          + 0.1 * (visual + volume + connections + dependencies + plugins) AS score,
       CASE WHEN score >= 90 THEN 'A' WHEN score >= 75 THEN 'B' WHEN score >= 60 THEN 'C' WHEN score >= 40 THEN 'D'
            ELSE 'F' END AS grade
FROM s
"""

DUCKDB_SQL = {"assess_projects": (assess_projects, ASSESS_PROJECTS_SQL)}
