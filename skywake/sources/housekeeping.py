"""Find folders superseded by updates and compactions."""

from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.sources.folder import Folder
from skywake.sources.table import Partitioning, Table

# Tables can be in the root folder itself or up to two levels below it.
_DEPTH_GLOBS = ("", "*/", "*/*/")


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the superseded folders of all tables in a warehouse or output folder.

    They are safe to delete once no running job reads them.
    """
    root = Folder(spark, path)
    table_paths = set()
    generations = defaultdict(list)
    for depth_glob in _DEPTH_GLOBS:
        table_paths.update(
            match.partition("revision=")[0]
            for match in root.find(f"{depth_glob}revision=*")
        )
        for match in root.find(f"{depth_glob}*=*/generation=*"):
            prefix, _, number = match.rpartition("=")
            generations[prefix].append(int(number))

    folders = [
        (root / f"{prefix}={number}").path
        for prefix, numbers in generations.items()
        for number in sorted(numbers)[:-1]
    ]
    for table_path in table_paths:
        folders += _infer_table(root / table_path).superseded()
    return sorted(folders)


def _infer_table(folder: Folder) -> Table:
    """Build a `Table` with an empty schema, inferring its partitioning from the folder layout."""
    columns = [
        match.split("/")[1].partition("=")[0] for match in folder.find("revision=*/*=*")
    ]
    partitioning = (
        Partitioning(columns[0], schemas.STRING, F.col(columns[0])) if columns else None
    )
    return Table(folder.spark, folder.path, schemas.schema(), [], partitioning)
