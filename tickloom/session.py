"""SparkSession setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Speculative execution of a fetch task would duplicate requests and exceed the request limit.
    "spark.speculation": "false",
    # Capturing the Python call site of every column takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Values from the cluster defaults or spark-submit take precedence over these.
TUNING_SETTINGS = {
    # Ticks compress so well that the default minimum split and partition sizes leave cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The main aggregations have about one group per trade, too many for the first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The library gives the same results with any other session."""
    session_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=session_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in TUNING_SETTINGS.items():
        if name not in session_settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
