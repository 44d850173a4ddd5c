"""Access shared storage from executor tasks, where Spark's filesystem APIs are unavailable."""

import re
from urllib.parse import quote

import pyarrow.fs


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI (file, hdfs, s3a, gs) to an Arrow filesystem and path."""
    uri = re.sub("^s3[an]:", "s3:", quote(path, safe="/:@"))
    return pyarrow.fs.FileSystem.from_uri(uri)
