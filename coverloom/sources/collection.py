"""Read and export the plan collection using JSON files and document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.functions.strict_json import to_json_schema
from coverloom.schemas import DOCUMENT
from coverloom.sources.endpoints import Endpoint

_DOCUMENT_JSON_SCHEMA = to_json_schema(DOCUMENT)
_DOCUMENT_FORMATS = ("json", "mongodb")


def scan_plans(spark: SparkSession, source: Endpoint) -> DataFrame:
    """Read the full plan collection with an explicit nested schema.

    JSON files and document stores use the JSON property names; other formats use the column names.
    """
    if source.format not in _DOCUMENT_FORMATS:
        return source.read(spark, DOCUMENT)
    return source.read(spark, _DOCUMENT_JSON_SCHEMA).select(
        *[
            F.col(json_field.name).cast(target_field.dataType).alias(target_field.name)
            for json_field, target_field in zip(
                _DOCUMENT_JSON_SCHEMA, DOCUMENT, strict=True
            )
        ]
    )


def export_json(documents_df: DataFrame, path: str) -> None:
    """Write plan documents to a new directory in JSON Lines format."""
    document_col = (
        F.struct(*DOCUMENT.names).cast(_DOCUMENT_JSON_SCHEMA).alias("document")
    )
    documents_df.select(document_col).select("document.*").write.json(path)
