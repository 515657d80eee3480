"""List the current and superseded data in an output folder, for external readers and cleanup jobs."""

from urllib.parse import unquote

from reeltally.sources.keyed_table import get_bucket_paths, get_latest_bucket_versions
from reeltally.sources.outputs import ADDITION, Output


def get_current_paths(output: Output, table: str) -> list[str]:
    """Return the table's current Parquet paths: one for a plain table, or one per bucket for a keyed table."""
    if bucket_versions := get_latest_bucket_versions(output / table):
        return get_bucket_paths(bucket_versions)
    version = output.current()
    if version is None or not version.table(table).exists():
        raise FileNotFoundError(
            f"No table called {table} has been published in {output.folder.path}"
        )
    return [version.table(table).path]


def create_or_replace_view(output: Output, table: str, view_name: str) -> None:
    """Atomically point a catalog view at the table's current version, giving it a stable name across reruns."""
    spark = output.folder.spark
    folders = [Output(spark, path).folder for path in get_current_paths(output, table)]
    data_paths = [
        folder.qualified()
        for folder in folders
        if any(name.endswith(".parquet") for name in folder.names())
    ]
    if not data_paths:
        raise FileNotFoundError(
            f"{table} has no file that a view could take its columns from"
        )
    union_query = " UNION ALL ".join(
        f"SELECT * FROM parquet.`{unquote(path)}`" for path in data_paths
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {union_query}")


def superseded(output: Output) -> list[str]:
    """Recursively list the paths of older versions that hold no current data. Nothing is deleted."""
    active_numbers = {
        version.number for version in get_latest_bucket_versions(output).values()
    }
    candidates = [
        version
        for version in output.older_than_current()
        if not (version.label or "").startswith(ADDITION)
    ]
    paths = [
        version.folder.path
        for version in candidates
        if version.number not in active_numbers
    ]
    for name in output.folder.names():
        if (
            name.isidentifier()
            and not name.startswith("_")
            and not (output.folder / name).is_file()
        ):
            paths += superseded(output / name)
    return paths
