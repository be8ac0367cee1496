"""SQL aggregates that merge partial results, written in Java.

Python can only add aggregates that see a whole group at once.  One written in Java against
``UserDefinedAggregateFunction`` has a merge step: every task reduces its own rows,
and only one partial result per group and task is shuffled.  The source is
compiled in the session with the compiler that Spark brings along for its
generated code, so no build step and no Java tools are needed.
"""

from __future__ import annotations

import io
import zipfile
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tablekit.runtime import fresh_path


def compile_jar(spark: SparkSession, source: str) -> str:
    """Compile one Java source file into a jar under the shared folder; its path."""
    jvm = spark.sparkContext._jvm
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.setParentClassLoader(jvm.Thread.currentThread().getContextClassLoader())
    compiler.cook(source)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as jar:
        for name, code in compiler.getBytecodes().items():
            jar.writestr(name.replace(".", "/") + ".class", bytes(code))
    path = jvm.org.apache.hadoop.fs.Path(fresh_path(spark, "aggregates") + ".jar")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(packed.getvalue())
    stream.close()
    return path.toString()


def register_merging_aggregate(spark: SparkSession, name: str, class_name: str, source: str) -> None:
    """Make the aggregate that ``source`` defines as ``class_name`` callable by
    ``name`` in SQL.  A class is compiled once per application."""
    try:
        spark.udf.registerJavaUDAF(name, class_name)
    except AnalysisException:  # not compiled in this application yet
        spark.sql(f"ADD JAR '{compile_jar(spark, source)}'")
        spark.udf.registerJavaUDAF(name, class_name)


def register_longest_string(spark: SparkSession, name: str = "longest_string") -> None:
    """Register the longest-string aggregate: most code points, ties to the
    smallest by binary comparison, ``''`` for a group without strings."""
    source = resources.files("tablekit.functions").joinpath("LongestString.java").read_text("utf-8")
    register_merging_aggregate(spark, name, "tablekit.functions.LongestString", source)
