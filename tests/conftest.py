import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ["TEST_DATA_DIR"]
    return lambda sf: os.path.join(root, sf if sf == "odd" else f"sf{sf}")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture()
def storage_key(spark, tmp_path):
    """A Hadoop credential store with a made-up key for the made-up account ``acct``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    setting = "hadoop.security.credential.provider.path"
    conf.set(setting, f"jceks://file{tmp_path}/keys.jceks")
    store = jvm.org.apache.hadoop.security.alias.CredentialProviderFactory.getProviders(conf).get(0)
    key = spark.sparkContext._gateway.new_array(jvm.char, 12)
    for k, letter in enumerate("bWFkZS11cA=="):
        key[k] = letter
    store.createCredentialEntry("fs.azure.account.key.acct.blob.core.windows.net", key)
    store.flush()
    yield
    conf.unset(setting)
