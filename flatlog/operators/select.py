"""Apply a caller's SQL SELECT list to a flat table exposed under its table name."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.operators.types import quote

_UNRESOLVED = ("UNRESOLVED_COLUMN", "UNRESOLVED_COLUMN.WITH_SUGGESTION", "UNRESOLVED_COLUMN.WITHOUT_SUGGESTION")


def _missing_column(err: AnalysisException) -> str | None:
    condition = err.getCondition() or ""
    if not condition.startswith("UNRESOLVED_COLUMN"):
        return None
    name = (err.getMessageParameters() or {}).get("objectName", "")
    name = name.strip()
    if name.startswith("`") and name.endswith("`") and "`.`" not in name:
        return name[1:-1].replace("``", "`")
    return None


def select_fields(spark: SparkSession, flat: DataFrame, table_name: str, fields: str,
                  fill_missing: bool = False) -> DataFrame:
    """``SELECT <fields> FROM <table_name>`` over ``flat``.

    ``fields`` is trusted SQL text: ``*``, aliases, expressions, table-qualified names,
    ``DISTINCT``, aggregates and windows all work, resolved case-insensitively.  The table
    is a uniquely named temporary view aliased to ``table_name``, dropped once the query is
    analysed.  With ``fill_missing``, a plain column the text names but the data lacks (a
    day whose payloads never carried that key) is added as a NULL string instead of failing.
    """
    while True:
        view = f"flatlog_{uuid.uuid4().hex}"
        flat.createOrReplaceTempView(view)
        try:
            return spark.sql(f"SELECT {fields} FROM {view} AS {quote(table_name)}")
        except AnalysisException as err:
            missing = _missing_column(err) if fill_missing else None
            if missing is None or missing in flat.columns:
                raise
            flat = flat.withColumn(missing, F.lit(None).cast("string"))
        finally:
            spark.catalog.dropTempView(view)
