"""Directory operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written directory to its target path, which must not exist yet."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(
            f"{target} exists already; is another job writing this table?"
        )
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files and directories that Spark skips because their names start with ``_`` or ``.``."""
    file_system, _ = _resolve_hadoop_path(spark, folder)

    def glob_status(pattern: str) -> list:
        return file_system.globStatus(_resolve_hadoop_path(spark, pattern)[1]) or []

    hidden_paths, parent_glob = [], folder
    while len(glob_status(parent_glob)):
        hidden_paths += [
            status.getPath().toString()
            for status in glob_status(f"{parent_glob}/[_.]*")
        ]
        parent_glob += "/[!_.]*"
    return sorted(hidden_paths)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the Spark application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
