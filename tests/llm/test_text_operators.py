"""Text operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salewatch.llm import decontamination, licenses, lines, ngram_join, packing, phrases, quality, sharding, spotsigs, warc
from salewatch.llm.components import connected_components
from salewatch.llm.staging import shared_folder, use_small_batches

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ir", "ol", "us")]
COLUMNS = "doc_id long, text string, n long, shard int, state string, score string, component_id long"


def prose(seed: int, n: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, n).tolist()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages and lines, and odd rows."""
    base, passage = prose(0, 120), prose(1, 60)
    near = [*base]
    near[50] = "changed"
    line = "A line that quite a few documents have."
    rows = [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, ""), (5, None), (6, "  \n\t "), (7, "two words"),
        (8, "two words"), (9, "la " * 400), (10, " ".join([*prose(2, 30), *passage, *prose(3, 30)])),
        (11, " ".join([*prose(4, 20), *passage, *prose(5, 10)])), (12, " ".join(prose(6, 9000))),
        (13, f"{line}\nown text\n{line}"), (14, f"  {line.upper()}\t\nmore\n\n"), (15, f"{line}\n{line}"), (15, f"{line}\n{line}"),
        (None, line), (16, "Straße Ωmega naïve 😀 " * 30), (17, "x" * 30_000),
    ]  # an id that repeats, and one that is missing
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, 7, "x", "y", 9) for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, nothing, texts):
    window = 13
    order = lambda i: -1 if i is None else i
    first = {}
    for i, t in sorted(texts, key=lambda r: order(r[0])):
        w = words_of(t)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), order(i))
    expected = []
    for i, t in texts:
        w = words_of(t)
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < order(i):
                keep[k : k + window] = [False] * window
        expected.append((i, " ".join(x for x, k in zip(w, keep) if k), len(w), keep.count(False)))
    found = [tuple(r) for r in phrases.without_repeated_passages(docs, window).collect()]
    assert Counter(found) == Counter(expected)
    assert phrases.without_repeated_passages(nothing).count() == 0


def test_passages_that_agree_in_half_of_their_hash_are_kept(spark):
    # 13 words each, found by trial: they share their anchor and the upper 32 bits of their hash
    one = "na fen lol kus sol na gen mol gir nol pir tus dir"
    two = "na fen lol kus sol fen pol mus fen ga kir kus kus"
    found = phrases.without_repeated_passages(spark.createDataFrame([(1, one), (2, two), (3, one)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: one, 2: two, 3: ""}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, nothing, texts, size, percent):
    sets = []
    for i, t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(t)]
        sets.append({tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    ids = defaultdict(list)
    for (i, _), g in zip(texts, group):
        ids[g].append(-1 if i is None else i)
    expected = [(i, len(s), None if min(ids[g]) < 0 else min(ids[g])) for (i, _), s, g in zip(texts, sets, group)]
    found = [tuple(r) for r in ngram_join.similar_documents(docs, size, percent).collect()]
    assert Counter(found) == Counter(expected)
    assert ngram_join.similar_documents(nothing).count() == 0


def test_bitmaps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(0)
    for n, changed in [(1, 1), (50, 0), (50, 7), (3000, 400)]:
        one, new = np.split(rng.integers(0, 1 << 63, n + changed, np.uint64), [n])
        two = np.concatenate([one[changed:], new])
        apart = np.bitwise_count(ngram_join._bitmap(one) ^ ngram_join._bitmap(two)).sum()
        assert apart <= 2 * changed and (apart > 0) == (changed > 0)


def test_groups_of_edited_copies_at_the_threshold(spark):
    """Copies with one to four edits each are linked in chains, and only some of them."""
    base = prose(300, 110)
    rng = np.random.default_rng(1)
    texts = []
    for i in range(150):
        own = [*base]
        for at in rng.choice(len(own), 1 + i % 4, replace=False):
            own[at] = f"edit{rng.integers(40)}"
        texts.append(own)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in texts]
    group = list(range(len(texts)))
    for _ in range(8):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(rows, 5, 80).collect()}
    assert found == dict(enumerate(group)) and 1 < len(set(group)) < len(texts)


def test_one_row_of_each_group_of_copies_is_kept(spark):
    one, two, three, four = (" ".join(prose(i, 60)) for i in range(200, 204))
    rows = [(None, one), (1, one), (2, f"{one} more"), (3, two), (3, two), (4, two), (5, three), (5, four), (6, four), (7, ""), (8, None)]
    rows += [(None, three + " " + four), (9, "own words")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    expected = [(None, one), (3, two), (5, three), (5, four), (7, ""), (8, None), (None, three + " " + four), (9, "own words")]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


def test_stages_and_operators_leave_columns_of_any_name_alone(spark, tmp_path):
    """Extra columns called like helper columns come back as they were; the texts are made up."""
    own = ["bitmap", "doc", "key", "row", "kept", "score", "n_lines", "n_dropped", "group", "before", "within", "place", "_doc", "_row"]
    shared = "a line that three documents have in common"
    texts = [(i, f"{' '.join(prose(i + 400, 40))}\n{shared}") for i in range(5)] + [(5, None), (6, "")]
    rows = [(i, t, len(t or ""), *[f"{c}{i}" for c in own]) for i, t in texts]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, n_chars long", *[f"{c} string" for c in own]]))
    spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, " ".join(prose(402, 40)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {i: tuple(f"{c}{i}" for c in own) for i, _ in texts}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        found = {r["doc_id"]: tuple(r[c] for c in own) for r in kept.collect()}
        assert found.items() <= expected.items() and len(found) >= 2, name
    placed = sharding.shuffled_shards(docs, ["doc_id"], shards=2)
    assert {r["doc_id"]: tuple(r[c] for c in own) for r in placed.collect()} == expected


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_repeated_lines(docs, nothing, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    order = lambda i: -1 if i is None else i
    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(order(i))
    expected = []
    for i, t in texts:
        all_lines = (t or "").split("\n")
        drop = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != order(i)
        kept = [line for line in all_lines if not drop(key(line))]
        expected.append((i, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    found = lines.without_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect())) == Counter(expected)
    assert lines.without_repeated_lines(nothing).count() == 0


@pytest.mark.parametrize("per_batch", [1, 2, 7, 1000])
def test_lines_are_settled_across_batches_and_partitions(spark, per_batch):
    rows = [(i, "\n".join(f"this line is number {j} of them" for j in range(i % 5 + 1))) for i in range(40)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", per_batch)
    try:
        found = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        kept = {r.doc_id: r.n_lines - r.n_dropped for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert kept == {i: 5 if i == 39 else 0 for i in range(40)}


def test_benchmark_search_finds_edited_items(spark, docs, nothing):
    items = {i: prose(100 + i, 20 + i) for i in range(20)}
    rng = np.random.default_rng(0)
    rows, planted = [], set()
    for i, item in items.items():
        changed = [*item]
        for at in rng.choice(len(item), int(0.2 * len(item)), replace=False):
            changed[at] = "edited"
        rows.append((i, " ".join([*prose(i, 40), *changed, *prose(i + 50, 40)]).upper()))
        planted.add((i, i))
        rows.append((i + 1000, " ".join(prose(i + 500, 150))))
    benchmark = spark.createDataFrame(
        [(i, ", ".join(w)) for i, w in items.items()] + [(90, None), (91, ""), (92, "la la")], "item_id long, text string"
    )
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    short = {(i, 92) for i, text in rows if " la la " in f" {text.lower()} "}  # too short for edits, so plain search finds it
    found = decontamination.benchmark_matches(texts, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted | short
    clean = decontamination.without_benchmark_items(texts, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(set(range(1000, 1020)) - {i for i, _ in short})
    long_items = benchmark.where("item_id != 92")
    assert decontamination.without_benchmark_items(docs, long_items).count() == docs.count()
    assert decontamination.benchmark_matches(nothing, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [30, 55, 150, 400])
def test_benchmark_search_finds_items_of_any_length_at_the_edit_limit(spark, size):
    rng = np.random.default_rng(size)
    items, texts = [], []
    for i in range(200):
        changed = rng.integers(10**6, size=size).astype(str).tolist()
        items.append((i, " ".join(changed)))
        for at in rng.choice(size, size // 5, replace=False):
            changed[at] = "edited"
        texts.append((i, " ".join([*prose(i, 40), *changed, *prose(i + 500, 40)])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert found.where("doc_id = item_id").count() >= 0.99 * len(items)


def test_short_items_and_scripts_without_spaces(spark):
    """Items without room for edits are found where plain search finds them, and characters count as words in Chinese."""
    short = ["blue", "no, thanks", "the red fox", "one two three four", "北京", "長い文章です"]
    long_item = "今天天气很好我们一起去公园散步然后吃午饭"
    texts = ["A BLUE sky; no thanks to the red fox!", "the red, red fox; one two  three\nfour", "他住在北京。", "これは長い文章ですね", "", None, "bluebird no thank"]
    texts += [f"早上。{long_item[:4]}不{long_item[5:]}。再见", "今天很好"]
    benchmark = spark.createDataFrame([*enumerate(short), (90, long_item), (91, "?!"), (92, None)], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), benchmark)

    def plain(text: str | None) -> str:
        spaced = re.sub(r"([\u3040-\u9fff])", r" \1 ", re.sub(r"[。!?;,]", " ", (text or "").lower()))
        return f" {' '.join(spaced.split())} "

    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(short) if plain(item) in plain(text)}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected | {(7, 90)}


def test_edits_within():
    item, text = np.array([1, 2, 3, 4], np.uint64), np.array([9, 9, 1, 3, 4, 9], np.uint64)
    assert decontamination.edits_within(item, text) == (1, 5)
    assert decontamination.edits_within(item, text[:0]) == (4, 0)


def test_packing_round_trip(docs, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = packing.pack_documents(docs, size=256).toPandas()
    pieces = defaultdict(list)
    for r in found.itertuples():
        pieces[r.sequence_id].append((r.offset, r.length))
    for own in pieces.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert sorted(pieces) == list(range(len(pieces)))
    ids = Counter(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    assert Counter(found[found.start == 0].doc_tokens) == ids
    assert found.length.sum() == sum(k * v for k, v in ids.items())
    assert packing.pack_documents(nothing).count() == 0


def test_word_tokenizer_equals_the_tokenizer(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's 3.5, isn't IT?  été İstanbul ΣΣ 中文 a\x1cb\x85c", "\t\n", "Ends. ends, ENDS."]
    all_texts = [t or "" for _, t in texts] + odd
    own = packing.WordTokenizer.at(path).encode(all_texts)
    for text, ids in zip(all_texts, own):
        assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_word_tokenizer_keeps_marks_and_special_tokens():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = ["Word", "é", "3", ".", "'s", "'", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "\0", "\u0301", " ", "\t", "\u3000"]
    made_up = ["".join(np.random.default_rng(i).choice(parts, 12)) for i in range(300)] + ["", " \n"]
    tokenizer = Tokenizer.from_file(path)
    for at in range(0, len(made_up), 5):
        some = made_up[at : at + 5]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordTokenizer.at(path).encode(some)]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in some]


def test_small_batches_unless_the_session_has_a_limit(spark):
    session, name = spark.newSession(), "spark.sql.execution.arrow.maxBytesPerBatch"
    use_small_batches(session)
    assert session.conf.get(name) == "4m"
    session.conf.set(name, "1m")
    use_small_batches(session)
    assert session.conf.get(name) == "1m"


def test_word_tokenizer_remembers_common_words_only(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    own = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, given = own.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    own.tokenizer = Recorder()
    for i in range(20):
        text = " ".join(["lantern", *(f"w{i}x{j}" for j in range(60)), "lantern"])
        (ids,) = own.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(own.known) <= 100 + 61
    assert sum("lantern" in words.split() for words in given) == 1


def test_word_tokenizer_tokenises_a_word_once():
    own = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, given = own.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    own.tokenizer = Recorder()
    list(own.encode(["Lantern lantern, LANTERN! lantern's", "lantern? lantern-like\tlantern"]))
    list(own.encode(["lantern; lantern2"]))
    assert " ".join(given).lower().count("lantern") == 1


def test_histogram_packing_keeps_counts():
    counts = {1: 1000, 7: 13, 50: 21, 64: 3, 99: 5, 100: 2}
    patterns = packing.pack_histogram(counts, 100)
    packed = Counter()
    for lengths, n in patterns:
        assert sum(lengths) <= 100 and n > 0
        packed.update({k: v * n for k, v in Counter(lengths).items()})
    assert packed == counts


@pytest.mark.parametrize("n", [0, 1, 2, 5, 97])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.range(n).select((F.col("id") % 40).alias("doc_id"), F.lit(3).alias("slot"))
    found = sharding.shuffled_shards(rows, ["doc_id"], shards=4).toPandas()
    slots = found.groupby("shard").slot.apply(sorted).tolist()
    assert all(s == list(range(len(s))) for s in slots) and len(found) == n
    assert not slots or max(map(len, slots)) - min([*map(len, slots), *[0] * (4 - len(slots))]) <= 1


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "ü" * 50_000), (None, "u", "same")]
    pages += [(i, f"http://b.example/{i}", f"<p>{' '.join(prose(i, 80))}</p>") for i in range(10, 300)]
    path = shared_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        payload, record = (html or "").encode(), found[page_id]
        assert (record.url, record.payload_bytes, record.payload_digest) == (url, len(payload), warc.payload_digest(payload))
        original = {1: 2, None: 2, 3: 4}.get(page_id)
        assert record.refers_to == original and record.record_type == ("revisit" if original else "response")
        assert original or bytes(record.payload) == payload
    empty = shared_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_quality_model_on_held_out_texts(spark, docs, nothing):
    rows = [(i, " ".join(prose(i, 80) if i % 3 else [prose(i, 1)[0]] * 80), int(i % 3 > 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = labelled.where("doc_id < 400").select("doc_id", "quality")
    model = quality.train_quality_model(labelled, labels)
    scored = quality.score_quality(labelled, model).join(labelled.where("doc_id >= 400"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.98
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(nothing, model).count() == 0
    untrained = quality.train_quality_model(labelled, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_fingerprints(docs, texts):
    rows = docs.select("doc_id", "text", spotsigs.fingerprint("text").alias("f")).collect()
    by_text = defaultdict(set)
    for r in rows:
        by_text[r.text or ""].add(r.f)
    assert all(len(v) == 1 for v in by_text.values())
    text = " ".join(f"the {a} {b}" for a, b in zip(prose(1, 50), prose(2, 50)))
    one, half, other = spotsigs._signatures([text, text[: len(text) // 2], "of " + " of ".join(prose(9, 50))])
    assert len(np.intersect1d(one, half)) >= len(half) - 1 and not len(np.intersect1d(one, other))


def test_license_matches(spark, docs, nothing):
    mit = dict(licenses.TEMPLATES[::-1])["MIT"]
    long_mit = max((t for name, t in licenses.TEMPLATES if name == "MIT"), key=len)
    rows = [(1, f"code\n{mit.upper()}\nmore"), (2, long_mit.replace(" ", "\n", 40)), (3, "Licensed to nobody."), (4, None), (5, "")]
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "MIT")}
    assert licenses.license_matches(docs).count() == 0 and licenses.license_matches(nothing).count() == 0


def test_licenses_in_clauses_and_inside_lines(spark):
    text = dict(licenses.TEMPLATES)
    bsd = text["BSD-2-Clause"].replace(" 1. ", "\n\n1. ").replace(" 2. ", "\n\n2. ")
    rows = [(1, "Some code. Released under the MIT License. More words follow here."), (2, f"Own words first.\n\n{bsd}\n\nAnd a long end."),
            (3, f"{bsd}\n\n3. {text['BSD-3-Clause']}")]
    names = ["GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0"]
    rows += [(i, f"Before it. {text[name]} After it.") for i, name in enumerate(names, 4)]
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {(1, "MIT"), (2, "BSD-2-Clause"), (3, "BSD-3-Clause")} | set(enumerate(names, 4))
    assert {(r.doc_id, r.license) for r in found} == expected


def test_windows_of_words():
    from salewatch.llm.words import split_words

    words = split_words(pa.array(["a b c", None, "", "b c", " B\tc "]), lower=True)
    hashes, bounds = words.windows(2)
    assert bounds.tolist() == [0, 2, 2, 2, 3, 4]
    assert hashes[1] == hashes[2] == hashes[3] != hashes[0]
    assert hashlib.sha256(words.data.tobytes()).hexdigest() == hashlib.sha256(b"a b cb c B\tc ").hexdigest()
