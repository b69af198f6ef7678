"""Manage small metadata files on any filesystem available through the cluster's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession

_created_in_this_run: set[str] = set()


class Folder:
    """A folder on shared storage, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._entry("")).toUri().toASCIIString()

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._fs.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._entry(""))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries."""
        statuses = self._fs.listStatus(self._entry("")) if self.has() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._draft(text)
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(
                f"{self.path}/{name} exists; is another job writing there?"
            )
        _created_in_this_run.add(f"{self.path}/{name}")

    def update_text(self, name: str, text: str) -> None:
        """Atomically overwrite a small file, so readers never see a partial write."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._draft(text), self._entry(name), rename_options)

    def _draft(self, text: str):
        temp_path = self._entry(f"_{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and record it as created by this run."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        _created_in_this_run.add(f"{self.path}/{name}")
        return name

    def discard(self, name: str) -> None:
        """Delete an entry only if this run created it."""
        if f"{self.path}/{name}" in _created_in_this_run:
            _created_in_this_run.remove(f"{self.path}/{name}")
            self._fs.delete(self._entry(name), True)
