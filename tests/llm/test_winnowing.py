import hashlib
import re

from corpora import corpus

from mdflow.llm.winnowing import compare_with_edits, mark_hashes, mark_positions, with_marks


def marked(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = with_marks(docs, **options).select("doc_id", "marks", mark_positions("marks").alias("places")).collect()
    return {r.doc_id: (r.marks, r.places) for r in rows}


def test_marks_are_the_rightmost_least_of_each_window(spark):
    texts = corpus(7, 40, 30)
    every = marked(spark, texts, window=1)  # the marks of all k-grams
    for i, (marks, places) in marked(spark, texts).items():
        hashes = [m >> 31 for m in every[i][0]]
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        assert len(hashes) == (max(1, len(words) - 4) if words else 0)
        kept = []
        for at in range(max(1, len(hashes) - 3) if hashes else 0):
            window = hashes[at:at + 4]
            kept.append(max(at + j for j, h in enumerate(window) if h == min(window)))
        assert places == sorted(set(kept)) and [m >> 31 for m in marks] == [hashes[p] for p in places]


def test_shared_words_share_a_hash(spark):
    shared = "one two three four five six seven eight"
    docs = spark.createDataFrame([(0, f"a b {shared} c"), (1, f"{shared} x y z q w e")], "doc_id long, text string")
    a, b = (set(r[0]) for r in with_marks(docs).select(mark_hashes("marks")).collect())
    assert a & b


def test_edits_take_the_start_of_the_next_document(spark):
    texts = corpus(8, 60)
    rows = [*enumerate(texts), (3, texts[3]), (3, "other"), (None, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS marks", "2 AS row", "3 AS n_chars")
    got = compare_with_edits(docs).collect()
    assert len(got) == len(rows)
    alone = {r.doc_id: r for r in got if r.doc_id not in (2, 3, None)}
    for i, r in alone.items():
        text, after = texts[i] or "", (texts[i + 1] or "") if i + 1 < len(texts) else "last"
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and (r.near_edited > 0.2 or len(text.split()) < 20)
        assert (r.near_edited == 1) >= (r.fingerprint == r.edited_fingerprint)
    assert len({(texts[i] or "", r.fingerprint) for i, r in alone.items()}) == len({texts[i] or "" for i in alone})
    assert compare_with_edits(docs.limit(0)).count() == 0
