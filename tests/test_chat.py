import pytest

from lumenflow.plans import chat, chat_sql
from tests.oracle import assert_same

CASES = sorted(chat_sql.ORACLES.items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_chat_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(chat, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_chat_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(chat, name)(spark, odd_dir), odd_dir, sql)
