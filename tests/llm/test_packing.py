import numpy as np
import pytest
from corpora import corpus
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mdflow.llm.packing import best_fit, fewest_bins, pack_pieces, packed_documents, token_pieces
from mdflow.llm.tokens import WordEncoder, tokenizer_path

FILE = "word_bpe_49k.json"


def test_words_are_encoded_like_whole_texts():
    whole, encode = Tokenizer.from_file(tokenizer_path(FILE)), WordEncoder(tokenizer_path(FILE))
    texts = [t for t in corpus(2, 30) if t] + [
        "it's don 't <|endoftext|>x", "\x1c! !\x1c!", "e\u0301 \u0301e", "\u0130\u03a3. \u01c5,", "a...b, c., 12,5", "No. Yes, no."]
    for text in texts:
        assert encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9))
def test_bound_never_exceeds_the_best_packing(lengths):
    def fewest(left, rooms):
        if not left:
            return len(rooms)
        options = [fewest(left[1:], [*rooms, 30 - left[0]])]
        for k in {r: k for k, r in enumerate(rooms) if r >= left[0]}.values():
            options.append(fewest(left[1:], [*rooms[:k], rooms[k] - left[0], *rooms[k + 1:]]))
        return min(options)

    lengths = sorted(lengths, reverse=True)[:7]
    sizes = np.array(lengths, np.int64)
    assert fewest_bins(sizes, 30) <= fewest(lengths, []) <= best_fit(sizes, 30)[2]


@pytest.mark.parametrize("part", [20_000, 25])
def test_packed_pieces_round_trip(spark, part):
    texts = corpus(4, 120)
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").selectExpr(
        "*", "7 AS offset", "'x' AS piece")
    rows = packed_documents(docs, tokenizer_path(FILE), capacity=100, partition_pieces=part).toPandas()
    whole = Tokenizer.from_file(tokenizer_path(FILE))
    expected = []
    for key, text in [*enumerate(texts), (0, texts[0])]:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(key, n, at, len(ids[at:at + 100]), np.array(ids[at:at + 100], "<u4").tobytes())
                     for n, at in enumerate(range(0, len(ids), 100))]
    rows["ids"] = rows["ids"].map(bytes)
    assert sorted(rows[["doc_id", "piece", "start", "length", "ids"]].itertuples(index=False, name=None)) == sorted(expected)
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        ends = one["length"].cumsum()
        assert ends.iloc[-1] <= 100 and [0, *ends[:-1]] == one["offset"].tolist()
    assert rows["sequence_id"].nunique() <= 1.1 * fewest_bins(rows["length"].to_numpy(), 100)


def test_partitions_exchange_until_nothing_is_saved(spark):
    # Lengths that leave gaps in small partitions but fit well over all.
    lengths = np.random.default_rng(6).integers(26, 50, 1500)
    pieces = spark.createDataFrame([*enumerate(lengths.tolist())], "id long, length long")
    rows = pack_pieces(pieces, 100, partition_pieces=30).toPandas()
    assert sorted(rows["id"]) == [*range(1500)]
    assert rows.groupby("sequence_id")["length"].sum().max() <= 100
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert [0, *one["length"].cumsum().iloc[:-1]] == one["offset"].tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, tokenizer_path(FILE))).count() == 0
    assert packed_documents(docs, tokenizer_path(FILE)).count() == 0
