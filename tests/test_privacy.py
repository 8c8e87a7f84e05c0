import re
import shutil
import subprocess

import pytest
from pyspark.sql import functions as F

from lumenflow.functions.crypto import decrypt_text, encrypt_text
from lumenflow.plans import privacy

KEY = bytes(range(32))  # made-up demonstration key for the test


def test_round_trip_and_format(spark, sf001):
    ciphers = privacy.encrypt_phones(spark, sf001, KEY)
    plain = privacy.decrypt_ciphers(spark, ciphers, KEY)
    accounts = spark.read.parquet(f"{sf001}/chat_accounts.parquet")
    joined = accounts.join(plain.withColumnRenamed("phone_number", "back"), "id")
    expected = F.when(F.col("phone_number") != "", F.col("phone_number"))
    assert joined.where(~F.col("back").eqNullSafe(expected)).count() == 0
    for row in ciphers.where(F.col("phone_cipher").isNotNull()).collect():
        assert re.fullmatch(r"[0-9a-f]{32}:([0-9a-f]{32})+", row["phone_cipher"])
    again = privacy.encrypt_phones(spark, sf001, KEY)
    same = ciphers.join(again, ["id", "phone_cipher"]).where(F.col("phone_cipher").isNotNull()).count()
    assert same == 0


def test_bad_input_gives_null(spark):
    df = spark.createDataFrame([("zz:zz",), ("00" * 16 + ":" + "11" * 16,), (None,), ("abc",)], "c string")
    assert [r[0] for r in df.select(decrypt_text("c", KEY)).collect()] == [None, None, None, None]
    wrong = bytes(range(1, 33))
    enc = spark.createDataFrame([("555-0100",)], "p string").select(encrypt_text("p", KEY).alias("c"))
    out = enc.select(decrypt_text("c", wrong)).first()[0]
    assert out != "555-0100"


def test_key_must_be_32_bytes(spark):
    with pytest.raises(ValueError):
        encrypt_text("p", b"short")


@pytest.mark.skipif(shutil.which("openssl") is None, reason="openssl not installed")
def test_openssl_decrypts(spark):
    enc = spark.createDataFrame([("+1 (555) 010-1234",)], "p string").select(encrypt_text("p", KEY).alias("c"))
    iv, body = enc.first()[0].split(":")
    out = subprocess.run(["openssl", "enc", "-d", "-aes-256-cbc", "-K", KEY.hex(), "-iv", iv],
                         input=bytes.fromhex(body), capture_output=True, check=True).stdout
    assert out.decode() == "+1 (555) 010-1234"


def test_mask(spark, sf001):
    rows = {r["id"]: r["masked"] for r in privacy.mask_phones(spark, sf001).collect()}
    phones = {r["id"]: r["phone_number"] for r in spark.read.parquet(f"{sf001}/chat_accounts.parquet").collect()}
    for i, p in phones.items():
        assert rows[i] == (None if not p else "•" * 7 + p[-4:])
