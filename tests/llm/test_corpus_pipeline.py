"""Each stage of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    """Made-up words in sentences."""
    words = ["river", "stone", "market", "evening", "letter", "window", "garden", "bridge", "quiet", "morning"]
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, junk, a benchmark passage and made-up personal data."""
    rng = random.Random(6)
    good = [prose(rng, 80) for _ in range(150)]
    junk = [" | ".join(x.upper() for x in prose(rng, 60).split()) for _ in range(75)]
    passage = prose(rng, 14)
    near = good[0].split()
    near[40] = "changed"
    rows = [(i, t) for i, t in enumerate(good + junk)]
    rows += [(500, " ".join(near)), (501, good[1]), (2, good[2]), (None, prose(rng, 80)), (None, good[3])]
    rows += [(600, f"{good[4][:200]} {passage} {prose(rng, 90)}"), (601, f"{prose(rng, 90)} Write to jane.roe@example.com today.")]
    rows += [(602, None), (603, "")]
    folder = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)
    table.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 150), 0) for i in range(225)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, passage


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.select("doc_id").collect())


def test_stages_do_their_work_on_what_the_last_one_kept(spark, tables):
    folder, rows, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in pipeline.STAGES] == ["quality classifier", "near duplicates", "benchmark decontamination", "personal data", "tokens"]

    good = pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns
    kept = {i for _, i in ids(good)}
    assert len(kept & set(range(150))) >= 147 and len(kept & set(range(150, 225))) <= 2 and not kept & {602, 603}

    one = pipeline.keep_one_of_each(spark, docs, folder)
    assert one.columns == docs.columns
    # 500 and 501 are copies, 2 stands there twice, and one row without an id copies 3.
    assert ids(one) == sorted([(False, i) for i, _ in rows[:225]] + [(True, 0)] + [(False, i) for i in (600, 601, 602, 603)])

    clean = {r.doc_id: r for r in pipeline.cut_benchmarks(spark, docs, folder).collect()}
    assert passage[:-1] not in clean[600].text and clean[600].n_chars == len(clean[600].text) and clean[5].text == rows[5][1]

    masked = {r.doc_id: r.text for r in pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert "jane.roe" not in masked[601] and masked[5] == rows[5][1]

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = [r for r in pipeline.to_tokens(spark, docs, folder).collect() if r.doc_id in (5, 600)]
    assert all(list(r.ids) == whole.encode(dict(rows[:225] + rows[230:])[r.doc_id], add_special_tokens=False).ids for r in tokens)


def test_the_whole_chain(spark, tables):
    folder, _, _ = tables
    out = pipeline.run(spark, folder)
    found = {i for _, i in ids(out)}
    assert {0, 1, 2, 600, 601} <= found and not found & {500, 501, 602, 603} and out.columns[0] == "doc_id"
