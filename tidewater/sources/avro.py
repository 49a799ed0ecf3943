"""Avro record datasets: read with the embedded schema, write replacing a folder.

The short format name ``avro`` is not registered in every deployment, so the
data source is addressed by its class name. Avro keeps Spark's nested types,
decimals, dates and timestamps; byte and short columns come back as int.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources import locations as loc

# Spark's built-in Avro data source, by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read every Avro file under ``path`` with the schema stored in the files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write(df: DataFrame, path: str) -> None:
    """Write ``df`` as Avro, replacing whatever the folder held.

    Files are staged by the output committer and moved into place when the
    job commits, so readers never see partial files.
    """
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


# Settings of the copy job, read from the Spark configuration.
FROM_PATH = "spark.copydata.frompath"
TO_PATH = "spark.copydata.topath"
CONTAINER_PATH = "spark.copydata.containerpath"
STORAGE_ACCOUNT = "spark.copydata.storageaccount"
REQUIRED = [FROM_PATH, TO_PATH, CONTAINER_PATH, STORAGE_ACCOUNT]
# Spark writes its configuration to event logs, so a key given here is refused.
STORAGE_ACCOUNT_KEY = "spark.copydata.storageaccountkey"


@dataclass(frozen=True)
class CopySettings:
    source: str
    destination: str
    base: str
    account: str


def copy_settings(spark: SparkSession) -> CopySettings:
    """Read the copy job's settings; every one is required."""
    values = {k: spark.conf.get(k, None) for k in REQUIRED}
    missing = [k for k, v in values.items() if not v]
    if missing:
        raise ValueError(f"missing required settings: {', '.join(missing)}")
    return CopySettings(*values.values())


def key_name(account: str) -> str:
    """The name under which Hadoop's blob store connector looks up an account's key."""
    return f"fs.azure.account.key.{account}.blob.core.windows.net"


def require_storage_key(spark: SparkSession, account: str) -> None:
    """Fail unless the deployment's Hadoop credential store holds the account's key.

    The connector itself reads the key from there; it never enters Python, the
    Spark configuration or a log. A key in plain configuration is an error.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if conf.get(key_name(account)) is not None or spark.conf.get(STORAGE_ACCOUNT_KEY, None):
        raise ValueError("the storage key is in the Spark configuration, which Spark logs; "
                         f"keep it in a Hadoop credential store as {key_name(account)}")
    if conf.getPassword(key_name(account)) is None:
        raise ValueError(f"missing required storage key: no Hadoop credential store holds {key_name(account)}")


def copy_dataset(spark: SparkSession, settings: CopySettings | None = None) -> str:
    """Copy an Avro dataset to a destination folder, replacing its contents.

    Paths without a scheme resolve against the base location. A destination
    equal to, inside or containing the source is refused before anything is
    written, so the source is never touched. Returns the destination path.
    The plan is one scan feeding one write: no shuffle.
    """
    s = settings or copy_settings(spark)
    require_storage_key(spark, s.account)
    source = loc.resolve(s.source, s.base)
    destination = loc.resolve(s.destination, s.base)
    loc.refuse_overlap(spark, source, destination)
    write(read(spark, source), destination)
    return destination
