"""The landing, staging and skills tables as declared tables.

Older landing files may lack columns added later; they are read under the
declared schema so missing nullable columns come back as null and columns the
schema does not know are dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the schema's columns, in order and type; a column
    the data lacks is null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def conform_landing(df: DataFrame) -> DataFrame:
    """Landing rows under the declared eleven-column schema; values unchanged."""
    return conform(df, schemas.LANDING)


def declare_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Create the staging and skills tables under ``root`` when absent, empty;
    existing tables are left untouched.  Returns their paths."""
    paths = {"staging": os.path.join(root, "staging"), "skills": os.path.join(root, "skills")}
    for name, schema in (("staging", schemas.STAGING), ("skills", schemas.SKILLS_TABLE)):
        path = paths[name]
        try:
            spark.read.parquet(path)
            continue
        except Exception:  # absent: create it below
            pass
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return paths
