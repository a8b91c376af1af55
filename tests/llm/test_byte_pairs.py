import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm import byte_pairs
from tests.llm.samples import ODD, table, texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def noise(n: int) -> list[str]:
    pick = random.Random(3)
    marks = list(" \n\t'sdtlrevm.,!?09éßñç\u00a0\u3000\u2028\x85\x1c日QZzxj-_") + ["'s", "  ", "\n\n", "<|endoftext|>"]
    return ["".join(pick.choices(marks, k=pick.randint(0, 80))) for _ in range(n)]


def test_ids_and_text_equal_the_tokenizers_own(spark):
    rows = [*ODD, *texts(20), *noise(3000)]
    docs = table(spark, rows).withColumn("ids", F.lit("clash"))
    coded = docs.withColumn("ids", byte_pairs.encode(F.col("text"), FILE))
    got = coded.withColumn("back", byte_pairs.decode(F.col("ids"), FILE)).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(FILE)
    for row, text in zip(got, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids, text
        assert row.back == tokenizer.decode(ids, skip_special_tokens=False)
    both = table(spark, rows).select("doc_id", byte_pairs.encode_and_decode(F.col("text"), FILE).alias("c")).orderBy("doc_id").collect()
    assert [(r.c.ids, r.c.text) for r in both] == [(r.ids, r.back) for r in got]


def test_forgotten_fragments_are_encoded_again(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    encoder, tokens = byte_pairs._encoder(FILE)
    import pyarrow as pa

    ids = next(encoder(iter([pa.array(["the cat and the dog and the cow on the hill"])])))
    assert byte_pairs._texts(ids, tokens).to_pylist() == ["the cat and the dog and the cow on the hill"]


def test_words_are_cut_apart():
    spec = byte_pairs._spec(FILE)[1]
    free, wide = byte_pairs.cut_pairs(byte_pairs.token_bytes(spec)), byte_pairs.wide_space_pairs()
    assert byte_pairs.fragments(b"the cat, it's  on", free, wide) == [b"the", b" cat", b",", b" it's", b"  on"]


def test_no_rows(spark):
    assert table(spark, []).select(byte_pairs.encode(F.col("text"), FILE)).collect() == []
