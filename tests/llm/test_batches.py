import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, unhex

from fanpulse.llm.batches import limit_arrow_batch_size, map_text_batches, map_texts
from fanpulse.session import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING


@pytest.mark.parametrize(
    ("own_limit", "limit"), [(None, ARROW_BATCH_BYTES), ("1m", 1 << 20)]
)
def test_default_batch_limit_applies_unless_already_configured(spark, own_limit, limit):
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_SETTING)
    if own_limit:
        session.conf.set(ARROW_BATCH_SETTING, own_limit)
    limit_arrow_batch_size(session)
    docs = session.range(200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    sizes_df = map_text_batches(
        docs,
        "text",
        "size long",
        lambda: lambda texts: [(sum(map(len, texts)),)] * len(texts),
    )
    assert sizes_df.agg(F.max("size")).first()[0] == pytest.approx(limit, abs=100_000)


def test_map_texts_does_not_modify_session_config(spark):
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_SETTING)
    original_conf = session.conf.getAll
    map_texts(
        session.range(1).select(lit("a").alias("text")),
        "text",
        "seen string",
        lambda text: (text,),
    ).collect()
    assert session.conf.getAll == original_conf


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    docs = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert (
        map_texts(docs, "text", "seen string", lambda text: (text,))
        .select("seen")
        .first()[0]
        == "a�b"
    )
