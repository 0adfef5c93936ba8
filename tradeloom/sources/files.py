"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read and write."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\n") if path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it doesn't exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_at_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    write_text(spark, f"{path}.draft", text)
    file_system, hadoop_path = locate(spark, path)
    if not file_system.rename(locate(spark, f"{path}.draft")[1], hadoop_path):
        raise OSError(f"could not create {path}")


def check_safe_to_overwrite(df: DataFrame, path: str) -> None:
    """Raise ValueError if ``df`` reads from ``path``, since an overwrite would delete the files before reading them."""
    spark = df.sparkSession
    file_system, hadoop_path = locate(spark, path)
    if file_system.exists(hadoop_path):
        target_uri = _normalize_uri(
            file_system.makeQualified(hadoop_path).toUri().toString()
        )
        # Concatenate in the JVM, as fetching a large table's file names one by one over Py4J would take minutes.
        input_uris = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join(
            "\n", df._jdf.inputFiles()
        )
        if any(
            _normalize_uri(uri).startswith(target_uri)
            for uri in input_uris.splitlines()
        ):
            raise ValueError(
                f"{path} is an input of this job, so it can't be its output too"
            )


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{parts.path}/"
