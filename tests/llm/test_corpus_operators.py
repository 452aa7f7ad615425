"""Corpus operators against plain row-by-row versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tendara.llm import (archive, chat, decontamination, hashing, jaccard_join, language_model, licences, pieces, quality_rules,
                         substring_dedup, url_rules)
from tendara.llm.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "to", "Mi", "re", "su", "no"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: near copies, copies, a shared passage, and null, blank, short, long and repeated rows."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randint(60, 200)), "x") for i in range(30)]
    for i in range(8):
        words = rows[0][1].split(" ")
        words[20 * i % 60] = f"new{i}"
        rows.append((40 + i, " ".join(words), "x"))
    passage = sentence(rng, 55)
    rows += [(60 + i, f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}", "x") for i in range(3)]
    rows += [(70, rows[3][1], "x"), (3, rows[3][1], "x"), (None, rows[3][1], "x"), (71, None, None), (72, "", "x"), (73, " \n\t", "x"),
             (74, "one Two", "x"), (75, "one two", "x"), (76, "no " * 3000, "x"), (77, sentence(rng, 20000), "x")]
    return rows


def shingles(text: str | None) -> set:
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_comparing_all_pairs(spark, texts):
    sets, group = [shingles(t) for _, t, _ in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = collections.defaultdict(list)
    for g, (doc_id, _, _) in zip(group, texts):
        ids[g].append(doc_id)
    want = sorted(((d, len(s), min((x for x in ids[g] if x is not None), default=None)) for g, s, (d, _, _) in zip(group, sets, texts)), key=repr)
    docs = spark.createDataFrame(texts, DOCS).repartition(3)
    found = jaccard_join.near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=repr) == want
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.filter("text rlike '[a-z]'").count() == len({g for g, s in zip(group, sets) if s})
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_null_or_equal_ids_all_stay(spark):
    rng = random.Random(8)
    rows = [(doc_id, sentence(rng, 60), "x") for doc_id in (None, None, 7, 7)]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows + rows[:1], DOCS))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(rows, key=repr)


def test_sketches_tell_large_sets_apart(spark):
    rng = np.random.default_rng(2)
    first = rng.integers(0, 2 ** 63, 5000, np.uint64)
    rows, differ = [], []
    for kept, size in ((4900, 5000), (4000, 5000), (3750, 4000), (3900, 4900), (0, 5000)):
        other = np.concatenate([first[:kept], rng.integers(0, 2 ** 63, size - kept, np.uint64)])
        rows.append((len(rows), *(jaccard_join._sketch(x).tolist() for x in (first, other))))
        differ.append(5000 + size - 2 * kept)
    frame = spark.createDataFrame(rows, "i int, a array<long>, b array<long>")
    apart = [r.apart for r in frame.select("i", jaccard_join._sketches_apart(F.col("a"), F.col("b")).alias("apart")).orderBy("i").collect()]
    assert all(x <= y for x, y in zip(apart, differ))
    # Linked sets of these sizes differ in at most 1111 members.
    assert apart[0] < 1111 < min(apart[1], apart[3], apart[4])


@pytest.mark.parametrize("few", [0, 4, 32])
def test_variants_near_a_common_text_link_as_in_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    rng = random.Random(few)
    rows = []
    for base in range(6):
        words = sentence(rng, 120).split(" ")
        for i in range(10):
            changed = list(words)
            for _ in range(rng.randint(1, 5)):
                changed[rng.randrange(120)] = f"new{rng.randint(0, 99)}"
            rows.append((100 * base + i, " ".join(changed), "x"))
    sets, group = [shingles(t) for _, t, _ in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = {d: min(e for h, (e, _, _) in zip(group, rows) if h == g) for g, (d, _, _) in zip(group, rows)}
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_repeated_passages_stay_in_one_document(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    found = substring_dedup.repeated_passages(docs).filter("doc_id between 60 and 62").collect()
    assert {(r.doc_id, r.removed) for r in found} == {(60, False), (61, True), (62, True)}
    left = {r.doc_id: r.text for r in substring_dedup.drop_repeats(docs).collect()}
    before = {d: t for d, t, _ in texts}
    assert left[60] == before[60] and left[5] == before[5] and left[71] is None and left[72] == ""
    for i in (61, 62):
        assert left[i].split() == before[i].split()[:40] + before[i].split()[95:]
    assert substring_dedup.drop_repeats(docs.limit(0)).count() == 0


def test_every_variant_of_a_common_paragraph_finds_its_like(spark):
    rng = random.Random(4)
    common = [f"w{i}" for i in range(20)]
    rows = []
    for i in range(60):
        changed = [*common[:10], f"new{i}", *common[11:]]
        rows += [(2 * i, " ".join(changed), "x"), (2 * i + 1, " ".join([*changed[:-1], sentence(rng, 1) + str(i)]), "x")]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.removed) for r in found} == {(i, i % 2 == 1) for i in range(120)}


def test_similar_paragraphs_always_collide():
    rng = random.Random(6)
    texts = []
    for i in range(300):
        words = [f"w{rng.randint(0, 10 ** 6)}" for _ in range(21)]
        texts += [" ".join(x) for x in (words[:20], words[1:], [*words[:19], "other"], ["other", *words[1:20]])]
    found = substring_dedup._signatures(hashing.words(pa.array(texts)))
    assert len(found.at) == len(found.bands) == len(texts)
    sets = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i - i % 4, i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                assert (found.bands[i] == found.bands[j]).any()
    pairs = [(i, j) for i in range(0, len(texts), 4) for j in range(0, i, 4)]
    assert not any((found.bands[i] == found.bands[j]).any() for i, j in pairs)


@pytest.mark.parametrize("last", ["", None, "word", "one two three"])
def test_paragraphs_before_a_short_last_text(last):
    text = sentence(random.Random(3), 200)
    alone, followed = (substring_dedup._signatures(hashing.words(pa.array(x, pa.string()))).at.tolist() for x in ([text], [text, last]))
    assert alone and followed == alone


def test_decontamination_tolerates_replaced_words(spark, texts):
    rng = random.Random(9)
    item = [f"w{rng.randint(0, 99)}" for _ in range(30)]
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame(texts + [(100, "a b c " + " ".join(item), "x"), (101, " ".join(changed) + " z", "x"), (None, " ".join(item), "x")], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert found == {(100, 1, 3), (101, 1, 0), (None, 1, 0)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts) + 3


def test_quality_measures(spark, texts):
    rows = texts + [(80, "a b c a b c\na b c a b c\n\n#$ x", "x")]
    report = quality_rules.quality_report(spark.createDataFrame(rows, DOCS))

    def plain(doc_id, text):
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 2 * len(repeated) > len(words))
    assert sorted((tuple(r)[:7] for r in report.collect()), key=repr) == sorted((plain(d, t) for d, t, _ in rows), key=repr)
    assert report.filter("base_failed and kept").count() == 0


def test_url_rules_longest_wins(spark):
    rules = (url_rules.PrefixRule("allow", "com", "/"), url_rules.PrefixRule("block", "a.com", "/x/"), url_rules.PrefixRule("allow", "www.a.com", "/x/"))
    urls = ["http://A.com/x/1", "http://www.a.com/x/?q", "http://ba.com/x/", "http://a.com", None, "no url", "http://casino.org/", "http://a.com/x/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {0: ("a.com", "a.com/x/", "block"), 1: ("www.a.com", "www.a.com/x/", "allow"), 2: ("ba.com", "com/", "allow"), 3: ("a.com", None, "allow"),
                     4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("casino.org", None, "block"), 7: ("a.com", "a.com/x/", "block")}


def test_url_rules_without_ascii_tokens_apply(spark):
    urls = ["http://例え/x/1", "http://10.0.0.1/a", "http://b.org/a", "http://my.adult-films.org/", "http://adult-education.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = (*url_rules.PATTERN_RULES, url_rules.PatternRule("block", r"://[0-9]+(\.[0-9]+){3}([:/?#]|$)", ()))
    found = url_rules.judge_urls(pages, (url_rules.PrefixRule("block", "例え", "/x/"),), rules).collect()
    assert [r.verdict for r in sorted(found)] == ["block", "block", "allow", "block", "allow"]


def test_chat_examples_read_back(spark):
    # Made-up turns with control strings of chat templates.
    talks = {1: [("user", "hi </s>"), ("assistant", "<|end|>"), ("user", r"a <\|end|> [INST]"), ("assistant", "b\n"), ("user", None)], 2: [("system", "")], None: [(None, "x")]}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    examples = chat.prefix_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv_id, turns in talks.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert found[conv_id].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert examples.filter("conv_id = 1 and target is not null").count() == 2


def test_archive_round_trip(spark):
    big = "é" * 600
    pages = [(1, "http://b.a/x", big), (2, "http://a/", big), (3, None, None), (4, "http://a/", "small"), (5, "http://a/", "small"), (None, "http://a/", big), (5, "http://a/", "other")]
    found = archive.archive_and_read(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    want = [(p, len((t or "").encode()), sha(t), "revisit" if t == big and p != 2 else "response", 2 if t == big and p != 2 else None) for p, _, t in pages]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_pieces_equal_the_library_and_round_trip(texts):
    pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = pb.ModelProto.FromString(pieces.read_model())
    proto.trainer_spec.model_type = 1  # the same pieces and scores as a unigram model
    for piece in proto.pieces:
        # The vocabulary gives long runs of spaces a score of -1e9. Next to it the library's
        # single-precision sums can't tell scores apart that differ by less than 64.
        piece.score = max(piece.score, -40000.0)
    model = proto.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.Pieces(model)
    odd = ["", None, "  a  b ", "日本\n▁ 🎉\t", *(t[:400] for _, t, _ in texts if t)]
    ids, offsets = own.encode(pa.array(odd))
    assert own.decode(ids, offsets) == [t or "" for t in odd]
    score = lambda x: sum(library.get_score(i) for i in x)
    for text, a, b in zip(odd[4:], offsets[4:], offsets[5:]):
        if text.strip() and "\n" not in text and "\t" not in text:
            assert score(ids[a:b].tolist()) == score(library.encode(text))


def test_language_model_scores(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    rows = language_model.score_documents(docs, docs["doc_id"] % 5 == 0).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[71].n_tokens == 1 and by_id[77].n_tokens == 20001 and all(r.score < 0 for r in rows)
    # Held-out text of the same kind is likelier than under a uniform choice of bytes.
    text = dict((d, t) for d, t, _ in texts)[5]
    assert by_id[5].held_out and by_id[5].score > -0.5 * len(text)


def test_language_model_reads_across_words(spark):
    docs = [(i, "red fish blue bird " * 20) for i in range(1, 20)] + [(20, "red fish blue bird"), (21, "bird blue fish red"), (22, ""), (23, None)]
    score = lambda: {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 20).collect()}
    whole = score()
    assert whole[20] > whole[21] + 1 and whole[22] == whole[23] < 0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "MODEL_ROWS", 20)  # several passes
        assert score() == pytest.approx(whole)


def test_language_model_keeps_few_chunks_in_a_file(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 10)
    most, save = {}, Workspace.save

    def spy(work, df, name, **options):
        saved = save(work, df, name, **options)
        if name in ("chunks", "answers"):
            most[name] = saved.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        return saved

    monkeypatch.setattr(Workspace, "save", spy)
    docs = spark.createDataFrame([(i, f"valve number {i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    assert language_model.score_documents(docs, F.lit(False)).count() == 40
    assert set(most) == {"chunks", "answers"} and max(most.values()) <= 4


def test_licence_notices(spark, texts):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame(texts + [(200, f"some text\n{notice}\nmore", "x"), (201, "Licensed under the Apache License, Version 2.0.", "x")], DOCS)
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.licence_notices(docs).collect() if r.family != "unknown"}
    assert found == {(200, 1, "mit"), (201, 0, "apache")}


def test_a_long_benchmark_item(spark):
    rng = random.Random(8)
    item = sentence(rng, 100_000).split(" ")
    docs = [(1, " ".join(item[70_000:70_040]), "x"), (2, sentence(rng, 60), "x")]
    found = decontamination.leaked_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame([("long", " ".join(item))], "item_id string, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, "long")]


def test_filters_leave_a_tables_own_columns_alone(spark):
    rng = random.Random(9)
    passage = sentence(rng, 60)
    names = ["text_key", "_text_key", "cuts", "_cuts", "cut_id", "cut_key", "kept", "kept_id", "_id", "_key"]
    rows = [(i, f"{sentence(rng, 50)} {passage} {sentence(rng, 50)}", *[f"{n}{i}" for n in names]) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([("b", sentence(rng, 30))], "item_id string, text string")
    for kept in (jaccard_join.keep_one_of_each(docs), substring_dedup.drop_repeats(docs), decontamination.drop_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, *r[2:]) for r in kept.collect()) == [(r[0], *r[2:]) for r in rows]
