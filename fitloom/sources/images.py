"""Decoding of raw PNG and JPEG files in the executor JVMs.

Spark's ``image`` source also uses the JDK codecs, but only reads standalone files. ``ImageDecoder.java``
is a small Java UDF that applies those codecs to a binary column, so images can stay in Parquet and
the executors need no Python imaging package.
"""

import io
import zipfile
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, call_udf, inline, isnotnull

from fitloom.functions.validation import first_failure_reason
from fitloom.session import new_scratch_path
from fitloom.sources import filesystem

_UDF_NAME = "fitloom_decode_image"
_JAR_SETTING = "spark.fitloom.imageDecoderJar"
_IMAGE_FIELDS = (
    "image_format string, height int, width int, channels int, pixels binary"
)


def decode_images(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded ``image_format``, ``height``, ``width``, ``channels`` and ``pixels``.

    Pixels are 8-bit values in (row, column, channel) order: grayscale or RGB, followed by alpha if
    present. All five columns are null if the file is not a complete image. Only ``pixels`` is null if it
    exceeds Spark's 2 GB limit for a single value.
    """
    if files.sparkSession.conf.get(_JAR_SETTING, None) is None:
        _register_decoder(files.sparkSession)
    # Wrap the UDF in a generator so it runs once per row, however often its fields are referenced downstream.
    return files.select("*", inline(array(call_udf(_UDF_NAME, "file_bytes")))).drop(
        "file_bytes"
    )


def decode_failure_reason() -> Column:
    """Return the reason a ``decode_images`` row has no pixels, or null if decoding succeeded."""
    return first_failure_reason(
        {
            "not a complete picture": isnotnull("image_format"),
            "too large for one Spark value": isnotnull("pixels"),
        }
    )


def _register_decoder(spark: SparkSession) -> None:
    """Compile and register the UDF using Spark's bundled Janino compiler, so the package needs no build step."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        resources.files(__package__).joinpath("ImageDecoder.java").read_text()
    )
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{name.replace('.', '/')}.class", bytes(bytecode))
    jar_path = filesystem.qualify_path(
        spark, f"{new_scratch_path(spark, 'image-decoder')}.jar"
    )
    filesystem.write_bytes(spark, jar_path, jar_buffer.getvalue())
    spark.sql(f"ADD JAR '{jar_path}'")

    # registerJavaFunction requires a generic signature, which Janino does not emit.
    decoder = compiler.getClassLoader().loadClass("fitloom.ImageDecoder").newInstance()
    return_type = getattr(spark._jvm, "org.apache.spark.sql.types.DataType").fromDDL(
        _IMAGE_FIELDS
    )
    spark._jsparkSession.udf().register(_UDF_NAME, decoder, return_type)
    spark.conf.set(_JAR_SETTING, jar_path)
