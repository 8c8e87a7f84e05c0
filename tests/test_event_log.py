"""The encryption key must not reach Spark's event log."""

import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from lumenflow.plans import privacy
root, logs = sys.argv[1:]
conf = {"spark.master": "local[2]", "spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false", "spark.eventLog.dir": logs, "spark.sql.warehouse.dir": logs + "/warehouse"}
spark = SparkSession.builder.config(map=conf).getOrCreate()
key = bytes(range(32))  # made up for the test
plain = privacy.decrypt_ciphers(spark, privacy.encrypt_phones(spark, root, key), key)
assert plain.where("phone_number is not null").count()
plain.write.format("noop").mode("overwrite").save()
spark.stop()
"""


def test_key_stays_out_of_the_event_log(sf0001, tmp_path):
    subprocess.run([sys.executable, "-c", SCRIPT, sf0001, str(tmp_path)], check=True, timeout=300)
    log = "".join(p.read_text(errors="replace") for p in tmp_path.iterdir() if p.is_file()).lower()
    assert "aesencrypt" in log
    assert bytes(range(8, 16)).hex() not in log and "8, 9, 10, 11, 12, 13" not in log
