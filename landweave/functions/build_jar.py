"""Compile the Java adapter: ``python -m landweave.functions.build_jar``.

The built jar ships with the package, so a JDK is only needed when editing the Java sources.
"""

import hashlib
import subprocess
import tempfile
import zipfile
from pathlib import Path

import pyspark

from landweave.functions.jvm import JAR_PATH

SOURCES = sorted(Path(__file__).with_name("java").rglob("*.java"))
DIGEST_ENTRY = "META-INF/sources.sha256"


def compute_source_digest() -> str:
    """Return the SHA-256 digest of the Java sources, stored in the jar to detect stale builds."""
    return hashlib.sha256(
        b"".join(source.read_bytes() for source in SOURCES)
    ).hexdigest()


def build_jar() -> None:
    """Compile against PySpark's bundled jars and package the classes into a reproducible jar."""
    classpath = Path(pyspark.__file__).with_name("jars") / "*"
    with tempfile.TemporaryDirectory() as classes_dir:
        options = ["--release", "17", "-proc:none", "-cp", classpath, "-d", classes_dir]
        subprocess.run(["javac", *options, *SOURCES], check=True)
        with zipfile.ZipFile(JAR_PATH, "w") as jar:
            jar.writestr(zipfile.ZipInfo(DIGEST_ENTRY), compute_source_digest())
            for class_file in sorted(Path(classes_dir).rglob("*.class")):
                entry = zipfile.ZipInfo(class_file.relative_to(classes_dir).as_posix())
                jar.writestr(entry, class_file.read_bytes(), zipfile.ZIP_DEFLATED)


if __name__ == "__main__":
    build_jar()
