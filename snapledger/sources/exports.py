"""Exports for downstream systems.

Each export is published atomically as the next ``export-<number>`` under the export directory and
supersedes the previous one. Readers use the highest number.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.files import HadoopPath

_PREFIX = "export-"


def _get_latest_export_number(export_root: HadoopPath) -> int:
    return max(
        (
            int(name.removeprefix(_PREFIX))
            for name in export_root.names()
            if name.startswith(_PREFIX)
        ),
        default=0,
    )


def get_current_export_path(spark: SparkSession, export_dir: str) -> str:
    """Return the path of the latest published export."""
    export_root = HadoopPath(spark, export_dir)
    export_number = _get_latest_export_number(export_root)
    if not export_number:
        raise FileNotFoundError(f"no export in {export_root}")
    return f"{export_root}/{_PREFIX}{export_number:06d}"


def export(
    df: DataFrame, export_dir: str, file_format: str, **options: str
) -> DataFrame:
    """Publish ``df`` in a Spark file format, and return a DataFrame that reads the published files."""
    spark = df.sparkSession
    export_root = HadoopPath(spark, export_dir)
    staging_path = export_root / f"pending-{uuid4().hex}"
    df.write.save(str(staging_path), file_format, **options)
    target_path = (
        export_root / f"{_PREFIX}{_get_latest_export_number(export_root) + 1:06d}"
    )
    staging_path.rename(target_path)
    return spark.read.load(str(target_path), file_format, df.schema)
