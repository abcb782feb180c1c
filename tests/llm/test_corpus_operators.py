"""Each corpus operator against a brute-force version, an exact round trip or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwkeeper.llm import jobs
from dwkeeper.llm.components import connected_components
from dwkeeper.llm.embeddings import similar_vectors
from dwkeeper.llm.minhash import band_keys, band_shape, near_duplicates, shared_counts
from dwkeeper.llm.mixing import mix, repeat_copies
from dwkeeper.llm.packing import hilbert_key, pack
from dwkeeper.llm.pii import find_spans, mask, mask_personal_data
from dwkeeper.llm.quality import MEASURES, judge, measure, posterior, with_measures
from dwkeeper.llm.rans import Table, decode, encode
from dwkeeper.llm.token_files import read_token_files, write_token_files
from dwkeeper.llm.tokens import encoder
from dwkeeper.llm.toxicity import EXCEPTIONS, Lexicon, _automaton, fold, learn, score_toxicity, weigh
from dwkeeper.llm.url_lists import apply_lists
from dwkeeper.llm.warc import SEEKABLE, read_archives, read_record, write_archives
from dwkeeper.llm.words import SLICE_BYTES, word_hashes
from dwkeeper.session import new_work_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def odd_texts() -> list[str | None]:
    draw = random.Random(3)
    plain = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    return [None, "", " ", "\n\n", "one", "Two  words", " lead and trail ", "a b　c d", "\x1cx\x1f y",
            "End... ÀÉÿ### (les&&&, un,*** x*5 it's! 's.\nÇa,$ b?!\nc", "é" * 2000, "x " * 3000, "l\nl\nl\n m\n m", "<|endoftext|> it's 12,5 ½", "ΑΣ Σ ß ŉ ﬁ é ́x",
            " ".join(draw.choices(plain, k=400)), " ".join(draw.choices(plain, k=90_000))]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCUMENT)


def test_word_hashes_follow_words_across_slices():
    texts = [*odd_texts(), "y" * (3 * SLICE_BYTES) + " tail"]
    hashes, bounds = word_hashes(pa.array(texts), lower=True)
    known: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        own = hashes[bounds[i]:bounds[i + 1]].tolist()
        assert len(own) == len(words_of(text))
        assert all(known.setdefault(w, h) == h for w, h in zip(words_of(text, True), own))
    assert len(set(known.values())) == len(known)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(10, 70)]
    star = [(100 + i, 500) for i in range(40)]
    found = dict(connected_components(spark.createDataFrame([*path, *star, (7, 7)], "u long, v long")).collect())
    assert found == {**dict.fromkeys(range(10, 71), 10), **dict.fromkeys([*range(100, 140), 500], 100)}


def brute_components(ids, linked):
    best = list(ids)
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    plain = [f"w{k}" for k in range(400)]
    texts = [None, "", "Same", "same", "two words", "TWO\twords"]
    for size in (8, 30, 120, 600):
        base = draw.choices(plain, k=size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()} for w in (words_of(t, True) for t in texts)]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = brute_components(range(len(sets)), linked)
    found = {r["doc_id"]: r for r in near_duplicates(rows(spark, texts), width=3, percent=85).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == expected
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (expected[i] == i) for i, r in found.items())


def test_near_duplicates_in_a_family_just_under_the_threshold(spark):
    # Forms that share 84 % with each other, and pairs of them at 88 %; all words are made up for the test.
    draw, form = random.Random(8), [f"w{k}" for k in range(300)]
    texts = []
    for k in range(1500):
        own = [f"own{k}x{i}" for i in range(29)]
        texts.append(" ".join(form + own))
        if k % 10 == 0:
            texts.append(" ".join(form + own[:8] + [f"new{k}x{i}" for i in range(21)]))
    pairs = [i for i, t in enumerate(texts) if "new" in t]
    order = draw.sample(range(len(texts)), len(texts))
    given = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(given, width=1, percent=85).collect()}
    assert found == {i: i - (i in set(pairs)) for i in range(len(texts))}


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_bands_find_pairs_at_the_threshold(percent):
    bands, bins = band_shape(percent)
    similarity = min(percent, 99) / 100
    assert 0 < (1 - similarity ** bins) ** bands <= 1 / 26_000
    draw = np.random.default_rng(percent)
    for _ in range(200):
        both = draw.integers(0, 2**63, 2000, dtype=np.uint64) * np.uint64(2)
        own = round(2000 * (1 - similarity) / (2 * similarity))
        a, b = (np.unique(np.concatenate([both, draw.integers(0, 2**63, own, dtype=np.uint64)])) for _ in range(2))
        assert (band_keys(a, bands, bins) == band_keys(b, bands, bins)).any()


def test_shared_counts_equal_intersections(monkeypatch):
    monkeypatch.setattr("dwkeeper.llm.minhash.FEW_SETS", 4)
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.zipf(1.3, size).astype(np.uint64)) for size in draw.integers(1, 400, 40)]
    expected = [[len(np.intersect1d(a, b)) if i < j else 0 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert shared_counts(sets).tolist() == expected


def test_personal_data_needs_its_checks():
    # Numbers and addresses are made up for the test.
    text = ("ask a.b@c-d.org or x@y, call +49 (30) 1234-567 now; 4111 1111 1111 1111 not 4111 1111 1111 1112; "
            "10.0.0.255 not 10.0.0.256; bank DE89370400440532013000, DE89370400440532013001; order 123-45-6789")
    spans = find_spans(text)
    assert [(text[a:b], k) for a, b, k in spans] == [
        ("a.b@c-d.org", "email"), ("+49 (30) 1234-567", "phone"), ("4111 1111 1111 1111", "card"), ("10.0.0.255", "ip"),
        ("DE89370400440532013000", "iban")]
    assert "<email>" in mask(text, spans) and "a.b@" not in mask(text, spans)
    assert [k for _, _, k in find_spans("ssn 123-45-6789")] == ["ssn"]
    assert find_spans(None) == find_spans("") == [] and mask(None, []) is None
    assert find_spans("1" * 200_000 + "a" * 200_000 + "@") == []
    assert find_spans("1.2.3." + "0" * 5000) == [(0, 5006, "ip")]


def test_account_numbers_end_before_the_next_word():
    # Specimen numbers that belong to nobody.
    numbers = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "SE4550000000058398257466",
               "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    for text in (" BIC ".join(numbers) + " BIC X", " ".join(numbers), " 2024 ".join(numbers), "NR12 3456 7890 " + ", ".join(numbers)):
        assert [text[a:b] for a, b, k in find_spans(text) if k == "iban"] == numbers


@pytest.mark.parametrize("text", ["a@b.c_d@e.f", "a@@b.cc x@b.c@d.ee", "é@b.cc.a@b", "1.2.3.4.5.6.7.8", "1.2.3 4.5.6.7", "@a.b"])
def test_personal_data_equals_plain_patterns(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    ip = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    expected = {(*m.span(), k) for k, p in (("email", email), ("ip", ip)) for m in re.finditer(p, text)}
    assert {s for s in find_spans(text) if s[2] in ("email", "ip")} == expected


def test_masking_passes_other_columns_through(spark):
    # The address is made up for the test.
    given = rows(spark, ["mail a@b.cc", None, ""]).withColumn("pii_spans", F.lit(1)).withColumn("a b", F.lit(2))
    found = mask_personal_data(given).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == ["mail <email>", None, ""]
    assert [len(r["pii_spans"]) for r in found] == [1, 0, 0] and found[0]["a b"] == 2


def test_quality_measures_equal_plain_counts():
    texts = [*odd_texts(), "a b c a b c", "a a a a", "# $5 <b>\n\nx | y\nx | y"]
    for text, found in zip(texts, measure(pa.array(texts, pa.string())).to_pylist()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts: dict[tuple, int] = {}
        for run in runs:
            counts[run] = counts.get(run, 0) + 1
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert found == dict(zip(MEASURES, (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                            len(lines) - len(set(lines)), len(covered))))


def test_votes_are_weighed_by_how_rules_agree():
    codes = np.array([int(x, 3) for x in ("1111", "2222", "1112", "2221")])
    good = posterior(codes, np.array([900, 100, 300, 30]), rules=4)
    assert good[0] > 0.9 and good[2] > 0.9 and good[1] < 0.1 and good[3] < 0.1


def test_quality_agrees_with_labels(spark, sf_dir):
    judged = jobs.document_quality(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")), "doc_id").where("not base_failed")
    right = judged.agg(F.avg((F.col("kept") == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    assert judge(with_measures(rows(spark, []))).count() == 0


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda m, d: datetime(2026, m, d)
    entries = spark.createDataFrame([
        ("spam", "bad.com", True, day(1, 10)), ("spam", "bad.com", False, day(3, 1)), ("spam", "BAD.com", True, day(6, 1)),
        ("ads", "x.bad.com", True, day(2, 1)), ("ads", "x.bad.com", True, day(2, 1)), ("ads", None, True, day(1, 1)),
        ("ads", "late.com", True, day(12, 1))], "list string, domain string, listed boolean, dated timestamp")
    captures = spark.createDataFrame([
        (1, "http://bad.com/a", day(1, 9)), (2, "http://bad.com/a", day(1, 10)), (3, "https://u@X.bad.com:8/?q", day(2, 5)),
        (4, "http://x.bad.com", day(3, 1)), (5, "http://notbad.com", day(2, 5)), (6, None, day(2, 5)), (7, "http://bad.com", None),
        (8, "//bad.com./", day(7, 1)), (8, "//bad.com./", day(7, 1))], "page_id long, url string, fetched_at timestamp")
    found = sorted((r["page_id"], [tuple(x) for x in r["listings"]], r["listed"]) for r in apply_lists(captures, entries).collect())
    spam, ads = ("spam", "bad.com"), ("ads", "x.bad.com")
    assert found == [(1, [], False), (2, [spam], True), (3, [ads, spam], True), (4, [ads], True), (5, [], False), (6, [], False),
                     (7, [], False), (8, [spam], True), (8, [spam], True)]
    assert apply_lists(captures.where("false"), entries).count() == 0


def test_lexicon_sees_through_disguises_but_not_exceptions():
    # The insult and its spellings are made up for the test.
    automaton = _automaton((("moro", 5.0), ("tras", 5.0)), EXCEPTIONS)
    assert weigh(fold("you M0R0N"), automaton) == weigh(fold("you mоrоn"), automaton) > 4
    assert weigh(fold("the trash can, empty"), automaton) == weigh(fold("humoron"), automaton) == 0
    assert weigh(fold(None), automaton) == 0


def test_hits_are_excused_as_a_search_over_all_phrases_does():
    draw, words = random.Random(3), ["ab", "moro", "tras", "x", "can", "trash", "moron"]
    weights, phrases = {"moro": 5.0, "tras": 2.0, "ab ": 1.0}, ("trash can", "x moron", "can ab x")
    automaton = _automaton(tuple(weights.items()), phrases)
    for _ in range(300):
        text = fold(" ".join(draw.choices(words, k=draw.randint(0, 30))))
        excused = [(m.start(), m.start() + len(p) + 1) for p in phrases for m in re.finditer(f"(?= {p} )", text)]
        hits = [(m.start(), m.start() + len(w), weight) for w, weight in weights.items() for m in re.finditer(f"(?= {w})", text)]
        total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y in excused))
        assert abs(weigh(text, automaton) - total / np.log(np.e + len(text) / 1000)) < 1e-9


def test_very_many_excused_hits_take_time_in_line_with_the_text():
    automaton, text = _automaton((("tras", 5.0),), EXCEPTIONS), fold("trash can " * 1_000_000)
    began = time.monotonic()
    assert weigh(text, automaton) == 0 and time.monotonic() - began < 30


def test_short_insults_and_harmless_phrases_are_learned(spark):
    """Labelled texts made up for the test: the insult has three letters, and one phrase with it is harmless."""
    draw, plain = random.Random(4), [f"word{i}" for i in range(60)]
    filler = lambda: " ".join(draw.choices(plain, k=12))
    labelled = [(f"{filler()} zug {filler()} {i}", 1) for i in range(150)] + [(f"{filler()} {i}", 0) for i in range(1500)]
    labelled += [(f"{filler()} alpine zug {filler()} {i}", 0) for i in range(12)]
    lexicon = learn(spark.createDataFrame(labelled * 2, "text string, toxic int"))
    assert "zug " in lexicon.weights and "alpine zug" in lexicon.exceptions
    given = [f"{filler()} end", "you zug", "zugspitze", "the alpine zug", "word1 word2"]
    scores = dict(score_toxicity(rows(spark, given), lexicon).collect())
    assert scores[1] > 0.3 and max(scores[i] for i in (2, 3, 4)) < 0.3


def test_copies_lie_in_different_sequences(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["north", "wind", "over", "hills", "cold", "sea", "grey"], k=60)) for _ in range(120)]
    packed = pack(rows(spark, texts).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))).coalesce(1), jobs.tokenizer_file("byte_bpe_50k.json"), end_id=0)
    whole = packed.where("start = 0").groupBy("doc_id", "sequence_id").count()
    assert packed.where("start = 0").count() == 240 and whole.where("count > 1").count() <= 2


def test_toxicity_on_held_out_labels(spark, sf_dir):
    tables = sf_dir.replace("sf0.01", "sf0.1")
    scored = jobs.toxic_documents(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    n = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85 and n.get((0, 1), 0) / n[0, 0] < 0.01


def test_toxicity_without_labels(spark):
    lexicon = learn(spark.createDataFrame([], "text string, toxic int"))
    assert lexicon == Lexicon({})
    assert [r["score"] < 0.3 for r in score_toxicity(rows(spark, [None, "", "x"]), lexicon).collect()] == [True] * 3


def test_archives_round_trip(spark):
    long, odd = "<p>é" * 60, "a\r\n\r\nb" * 30
    given = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "http://c", None), (4, "d", ""), (5, "e", "short"), (6, "f", "short"),
             (7, "g", odd), (7, "g", odd), (None, "h", long), (0, "i", odd)]
    index = write_archives(spark.createDataFrame(given, "page_id long, url string, html string"), new_work_dir(spark, "warc"))
    found = read_archives(index).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    refers = {long: 1, odd: 0}
    expected = [(i, "response" if refers.get(t, i) == i else "revisit", None if refers.get(t, i) == i else refers[t],
                 len((t or "").encode()), digest(t)) for i, _, t in given]
    got = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all(hashlib.sha256(r["payload"]).hexdigest() == r["payload_digest"] for r in found if r["record_type"] == "response")
    entry = index.where("page_id = 5").first().asDict()
    assert read_record(entry)[-1] == b"short"
    with open(entry["path"].removeprefix("file:"), "rb") as file:
        assert file.read()[-4:] == SEEKABLE.to_bytes(4, "little")
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"),
                                        new_work_dir(spark, "warc"))).count() == 0


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(9)
    centre = draw.standard_normal((6, 24))
    vectors = [c + draw.standard_normal(24) * s for c in centre for s in (0, 0, 0.05, 0.1, 0.12, 0.14, 0.16, 0.2, 0.3)]
    given = [(i, v.astype(np.float32).tolist(), i % 2 if i % 7 else None) for i, v in enumerate(vectors)]
    given += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [1.0, None], 1), (904, [], 1), (905, [2.0], 1), (906, [3.0], 1)]
    sound = [None if label is None or not v or None in v or not np.isfinite(v).all() or not any(v) else np.array(v, np.float64) / np.linalg.norm(v)
             for _, v, label in given]
    linked = [(a, b) for a in range(len(given)) for b in range(a) if given[a][2] == given[b][2] and sound[a] is not None
              and sound[b] is not None and len(sound[a]) == len(sound[b]) and sound[a] @ sound[b] >= 0.98]
    expected = brute_components([g[0] for g in given], linked)
    found = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(
        given, "vec_id long, embedding array<float>, label int"), 0.98).collect()}
    assert len(linked) > 20
    for k, (vec_id, *_) in enumerate(given):
        assert found[vec_id]["n_links"] == sum(k in pair for pair in linked)
        assert found[vec_id]["component_id"] == expected[k] and found[vec_id]["kept"] == (expected[k] == vec_id)


def test_crowded_cells_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("dwkeeper.llm.embeddings.PART_ROWS", 16)
    draw = np.random.default_rng(2)
    centre = draw.standard_normal(16)
    given = [(i, (centre + 0.01 * draw.standard_normal(16)).tolist(), 1) for i in range(90)]
    found = similar_vectors(spark.createDataFrame(given, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(89, 0)}


def test_similar_vectors_with_text_labels_missing_ids_and_no_rows(spark):
    schema = "vec_id long, embedding array<double>, label string, node string, digest string"
    given = [(5, [1.0, 0.0], "cat", "x", "y"), (None, [2.0, 0.0], "cat", "x", "y"), (7, [1.0, 0.0], "dog", "x", "y"),
             (None, [0.0, 1.0], "dog", "x", "y"), (5, [1.0, 0.01], "cat", "x", "y")]
    found = similar_vectors(spark.createDataFrame(given, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (5, 2, 5, True), (None, 2, 5, False), (7, 0, 7, True), (None, 0, None, True), (5, 2, 5, True)], key=str)
    assert similar_vectors(spark.createDataFrame([], schema)).count() == 0


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(hilbert_key(points, bits=3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_ids_equal_the_tokenizer(name):
    encode_text = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in odd_texts():
        ids = encode_text.pieces.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode_text.encode(text), "<u4").tolist() == ids


def test_packing_places_each_id_once(spark):
    texts = odd_texts()
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    pieces = pack(rows(spark, [*texts, texts[-2]]), path, end_id=0).collect()
    for i, text in enumerate([*texts, texts[-2]]):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        assert b"".join(p["ids"] for p in own) == encoder(path).encode(text) + bytes(4)
    for number in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == number), key=lambda p: p["offset"])
        size = sum(p["length"] for p in own)
        assert [p["offset"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        assert size == own[0]["sequence_length"] <= 1024 and size & (size - 1) == 0
    assert pack(rows(spark, []), path, end_id=0).count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    given = [(i, " ".join("w" * draw.randint(1, 40)), "en", draw.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(3000)]
    given += [(None, None, None, "empty", None), (5000, "", "en", "empty", 0)]
    mixed = mix(spark.createDataFrame(given, DOCUMENT).withColumn("copies", F.lit(9)))
    found = mixed.collect()
    total = sum(r["size"] for r in found)
    by = {s: [r for r in found if r["source"] == s] for s in ("a", "b", "c", "empty", None)}
    target = {s: r[0]["target"] for s, r in by.items()}
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total and target["empty"] == 0
    for own in by.values():
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 40
        assert own[0]["target"] <= 2 * own[0]["source_size"] and max(r["copies"] for r in own) <= 2
    assert sorted(map(str, found)) == sorted(map(str, mixed.repartition(7).collect()))
    assert repeat_copies(mixed).count() == sum(r["copies"] for r in found)
    assert mix(rows(spark, [])).count() == 0


def greedy_copies(rows: list, target: float, most: float) -> list[int]:
    """Copies of one source's documents, chosen one step of the order after another."""
    weigh = lambda size: 0.9 ** int(np.log2(max(size, 1)))
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        enough = sum(min(most, level * weigh(r["size"])) * r["size"] for r in rows) >= target
        low, high = (low, level) if enough else (level, high)
    expected = [min(most, high * weigh(r["size"])) for r in rows]
    copies = [int(x + 1e-9) for x in expected]
    room = target - sum(c * r["size"] for c, r in zip(copies, rows))
    steps: dict[int, list[int]] = {}
    for i, (x, c, r) in enumerate(zip(expected, copies, rows)):
        if x - c > 1e-9:
            odds = r["draw"] / (1 - r["draw"]) * (1 - x + c) / (x - c)
            steps.setdefault(int(odds / (1 + odds) * 65536), []).append(i)
    for _, own in sorted(steps.items()):
        if len(own) == 1 and 0 < rows[own[0]]["size"] <= room and room > 1e-4 * target:
            copies[own[0]] += 1
            room -= rows[own[0]]["size"]
    return copies


def test_mix_picks_what_a_document_by_document_choice_picks(spark):
    draw = random.Random(2)
    given = [(i, " ".join(["w"] * int(draw.paretovariate(0.8) * 5 % 3000 + 1)), "en", "abc"[i % 3], 1) for i in range(240)]
    found = mix(spark.createDataFrame(given, DOCUMENT)).withColumn(
        "draw", (F.shiftrightunsigned(F.xxhash64(F.lit(1), "doc_id", F.lit(None).cast("string")), 11) + 0.5) / float(1 << 53)).collect()
    for source in "abc":
        own = [r for r in found if r["source"] == source]
        assert [r["copies"] for r in own] == greedy_copies(own, own[0]["target"], 2.0)


def test_a_huge_document_leaves_its_source_near_the_target(spark):
    sizes = [60_000, *[20 + i % 60 for i in range(1200)]]
    for seed in range(4):
        given = [(i, "w " * n, "en", "a", 1) for i, n in enumerate(sizes)] + [(9999, "w " * 90_000, "en", "b", 1)]
        own = mix(spark.createDataFrame(given, DOCUMENT), weights=(1, 2), share=0.7, seed=seed).where("source = 'a'").collect()
        lacking = own[0]["target"] - sum(r["copies"] * r["size"] for r in own)
        assert 0 <= lacking <= 80


def test_documents_without_ids_are_drawn_by_their_texts(spark):
    given = [(None, f"word{i} " * 5, "en", "a", 1) for i in range(300)] + [(1, "w " * 1500, "en", "b", 1)]
    copies = {r["copies"] for r in mix(spark.createDataFrame(given, DOCUMENT), weights=(1, 2), share=0.8).where("source = 'a'").collect()}
    assert len(copies) == 2


def test_rans_round_trip():
    draw = np.random.default_rng(4)
    for ids in (np.zeros(5000, int), draw.zipf(1.3, 70_001) % 49_000, np.arange(3), np.zeros(0, int)):
        table = Table.of_counts(np.bincount(ids, minlength=3))
        data = encode(ids, table)
        assert (decode(data, len(ids), table) == ids).all()
    assert len(encode(np.zeros(5000, int), Table.of_counts(np.array([5000])))) == 8 * 1024


def test_token_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr("dwkeeper.llm.token_files.BLOCK_IDS", 2000)
    texts, path = odd_texts(), jobs.tokenizer_file("word_bpe_49k.json")
    index = write_token_files(rows(spark, texts), path, new_work_dir(spark, "tokens"), end_id=2)
    found, start = read_token_files(index).orderBy("doc_id").collect(), 0
    for text, row in zip(texts, found, strict=True):
        ids = encoder(path).encode(text) + (2).to_bytes(4, "little")
        assert (row["start"], zlib.crc32(row["ids"])) == (start, zlib.crc32(ids))
        start += len(ids) // 4
    first = index.first()["path"].removeprefix("file:")
    with open(first, "r+b") as file:
        file.seek(index.first()["position"] + 30)
        file.write(b"damaged!")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(index).collect()
    assert read_token_files(write_token_files(rows(spark, []), path, new_work_dir(spark, "tokens"), 2)).count() == 0
