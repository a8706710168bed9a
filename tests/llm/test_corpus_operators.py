"""The corpus operators on small made-up texts, against brute force, exact round trips or known answers."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlens.llm import decontaminate, language_model, lines, mixing, quality, recompression, simhash, suffixes, token_files, toxicity
from flightlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words int, key string"

#: Made-up pieces with accents, marks, digits, contractions, line ends and control characters.
WORDS = "it's don't 'quoted' x' Été. garçon,\nÜber näher!?\nEnd ß× ªb 12ab a1 b.\n\nc d\n e\x1cf g\x85h i\xa0j ñandú... 漢字 end.\n"


def _sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: copies, near copies, a shared passage, a run of one word, short, blank and missing ones.
    rng = random.Random(1)
    own = [_sentence(rng, 80) + "." for _ in range(30)]
    passage = _sentence(rng, 60)
    shared = [f"{_sentence(rng, 30)} {passage} {_sentence(rng, 20)}." for _ in range(3)]
    near = own[0].replace(own[0].split()[5], "changed", 1)
    odd = ["no " * 120, "one two three", " \t\n ", "", None]
    return [*own, own[1], own[1], near, *shared, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns bear names that the operators use inside; one id is missing, one row appears twice."""
    rows = [(i if i != 7 else None, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_rules_keep_prose_and_drop_menus(spark, docs, empty):
    prose = "This is a line of plain text that ends as it should, with a full stop.\n"
    text = prose + "Another line follows here and it says something else entirely, at some length."
    menu = "\n".join(["home | news | sport | weather | contact | help | about us | imprint"] * 4 + [prose.strip()])
    made = spark.createDataFrame([(1, text), (2, menu), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["quality"] for r in quality.clean_lines(made).collect()}
    assert got[1]["kept"] and not got[2]["kept"] and not got[3]["kept"] and got[3]["n_words"] == 0
    assert got[2]["n_dup_lines"] == 3 and got[2]["n_symbols"] == 28
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(empty).count() == 0


def _brute_cut(texts, width):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), hashlib.sha256(b" ".join(x for i, x in enumerate(w) if i not in gone)).hexdigest()))
    return out


def test_repeated_passages_match_brute_force(docs, empty):
    rows = docs.collect()
    got = recompression.remove_repeats(docs).select("cut.n_words", "cut.n_removed", "cut.sha256").collect()
    assert sorted(map(tuple, got)) == sorted(_brute_cut([r["text"] for r in rows], 35))
    spans = suffixes.shared_passages(docs).agg(F.sum("n_words")).first()[0]
    assert spans == sum(x[1] for x in _brute_cut([r["text"] for r in rows], 50))
    assert recompression.remove_repeats(empty).count() == suffixes.shared_passages(empty).count() == 0


def test_fingerprint_groups_match_brute_force(docs, empty):
    got = simhash.near_duplicates(docs).collect()
    prints = sorted({r["fingerprint"] for r in got})
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    for r in got:
        ids = [x["doc_id"] for x in got if x["fingerprint"] in group[r["fingerprint"]] and x["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})
    assert simhash.one_of_each(empty).count() == 0


def test_thresholds_satisfy_the_pigeonhole_principle():
    sample = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500)
    for parts in (2, 3, 4):
        plan = simhash.plan_partitions(sample, 10**6, parts, 3)
        assert sum(limit for _, limit in plan) == 3 - parts + 1
        assert sum(mask for mask, _ in plan) == 2**64 - 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_lines_with_small_changes_leave_one(spark, empty):
    line = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau 17"
    rows = [(1, line + ".\nshort one"), (2, line.upper().replace("17", "23") + "!"), (3, "a wholly different line of some other words"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lines.drop_repeated_lines(docs)
    assert {r["doc_id"]: r["dropped"] for r in found.collect()} == {1: [], 2: [0], 3: [], None: []}
    assert {r["doc_id"]: r["text"] for r in lines.without_lines(docs, found).collect()}[2] == ""
    assert lines.drop_repeated_lines(empty).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_changed_words_match_brute_force(spark):
    # Made-up lines; each has versions with one or more words replaced, some beyond the allowed difference.
    rng = random.Random(4)
    made = []
    for n in (5, 7, 10, 14, 20, 30) * 3:
        line = _sentence(rng, n).split()
        made.append(" ".join(line))
        for changed in (1, max(1, n // 8), n // 5, n // 3):
            version = list(line)
            for i in rng.sample(range(n), changed):
                version[i] = _sentence(rng, 1)
            made.append(" ".join(version))
    group = list(range(len(made)))
    for i, a in enumerate(made):
        for j, b in enumerate(made[:i]):
            if group[i] != group[j] and 5 * _edits(a, b) <= max(len(a), len(b)):
                group = [group[j] if g == group[i] else g for g in group]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    kept = {r["doc_id"] for r in lines.drop_repeated_lines(docs).where(F.size("dropped") == 0).collect()}
    assert kept == {group.index(g) for g in group}


def test_short_lines_leave_one_of_each(spark):
    # Made-up menu lines, numbers and rules.
    rows = [(1, "Read more\n---\n12"), (2, "read more...\nRead mere\n---\n12"), (3, "Home\nREAD MORE\nhome")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["dropped"] for r in found.collect()} == {1: [], 2: [0], 3: [1, 2]}


def test_lines_with_every_second_word_changed_leave_one(spark):
    # Made-up lines; one letter of each second word differs.
    rows = [(1, "market garden window station bridge"), (2, "market gardon window stetion bridge"), (3, "harbor gardon castle stetion forest")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["dropped"] for r in found.collect()} == {1: [], 2: [0], 3: []}


def test_mixture_meets_its_targets(docs, empty):
    mixed = mixing.mix_sources(docs, block_words=8).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs, block_words=8).collect()))
    total = sum(r["size"] * r["copies"] for r in mixed)
    targets, taken = {}, Counter()
    for r in mixed:
        assert r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]
        targets[r["source"]] = r["target"]
        taken[r["source"]] += r["taken"] * r["copies"]
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[s] - t) <= 32 for s, t in targets.items())
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mix_sources(empty).count() == 0


def test_the_schedule_decides_what_is_taken(spark, monkeypatch):
    # Made-up sources of 3000, 6000 and 9000 words.
    rows = [(100 * s + i, "word " * 300, f"source{s}") for s in (1, 2, 3) for i in range(10 * s)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole = mixing.mix_sources(docs).collect()
    real = mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda targets, slots: real(targets, slots).where("slot < 40"))
    part = mixing.mix_sources(docs).collect()
    assert sum(r["taken"] for r in part) <= (40 + 3 * mixing.SPARE_BLOCKS) * 64 < sum(r["taken"] for r in whole)
    slots = {r["name"]: r["n"] for r in real(_targets(spark, [1.0, 3.0, 2.0]), 600).where("slot between 200 and 319").groupBy("name").agg(F.count("*").alias("n")).collect()}
    assert all(abs(slots[i] - 20 * t) <= 2 for i, t in enumerate([1, 3, 2]))


def _targets(spark, targets):
    return spark.createDataFrame(list(enumerate(targets)), "name long, target double")


def test_tiny_sources_keep_their_share_of_the_mixture(spark):
    rows = [(i, "word " * 15, f"tiny{i}") for i in range(40)] + [(100 + i, "word " * 500, "large") for i in range(20)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in mixed:
        taken[r["source"]] += r["taken"]
        assert r["taken"] == 0 or r["first_slot"] is not None
    assert all(abs(taken[r["source"]] - r["target"]) <= 1 for r in mixed)


def test_leaks_are_found_when_reworded(spark, docs, texts, empty):
    item = " ".join(texts[2].split()[10:50])
    reworded = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    made = docs.select("doc_id", "text").union(spark.createDataFrame([(900, f"{texts[8]} {reworded} {texts[9]}")], "doc_id long, text string"))
    bench = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(made, bench).collect()) == [(2, 5), (900, 5)]
    assert decontaminate.without_leaks(docs, bench).count() == docs.count() - 1
    assert decontaminate.find_leaks(empty, bench).count() == 0


def test_long_items_are_found_wherever_they_begin(spark):
    # Made-up items of 130 to 1500 words, each copied whole into a longer text, and one text that holds a third of one.
    rng = random.Random(6)
    items = [_sentence(rng, n) for n in (130, 250, 500, 1500)]
    rows = [(10 * i + k, f"{_sentence(rng, before)} {item} {_sentence(rng, 300)}") for i, item in enumerate(items) for k, before in enumerate((1, 77, 400))]
    rows.append((99, f"{_sentence(rng, 200)} {' '.join(items[2].split()[:170])} {_sentence(rng, 200)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(10 * i + k, i) for i in range(4) for k in range(3)]
    assert all(r["common"] == 1 for r in found)


def test_altered_insults_score_high():
    # Made-up sentences; the insults mark the toxic half.
    rng = random.Random(2)
    clean = [f"{_sentence(rng, 9)}. {_sentence(rng, 9)}." for _ in range(200)]
    toxic = [f"{_sentence(rng, 9)}. {_sentence(rng, 4)} {rng.choice(['numbskull', 'wretched'])} {_sentence(rng, 4)}." for _ in range(60)]
    scorer = toxicity.train([pa.array([*clean, *toxic])], np.array([0] * 200 + [1] * 60))
    tests = ["you numbxskull there", "what a w-retched day", _sentence(rng, 9), "", None]
    p = scorer.probability(scorer.of_texts(pa.array(tests, pa.string()))).tolist()
    assert min(p[:2]) > 0.7 and max(p[2:]) < 0.3


def test_toxicity_of_odd_rows_is_defined(spark, empty):
    # Made-up documents; every tenth holds an insult.
    rng = random.Random(5)
    rows = [(i, f"{_sentence(rng, 8)} {'numbskull' if i % 10 == 0 else 'neighbour'} {_sentence(rng, 5)}.", 7, "k") for i in range(300)]
    rows += [(900, None, 7, "k"), (901, "", 7, "k"), (None, "a numbskull", 7, "k"), rows[0], (902, "word " * 300_000 + "numbskull", 7, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = [(i, int(i % 10 == 0)) for i in range(300)] + [(0, 1), (900, None), (901, 0), (None, 1), (5000, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = docs.select("doc_id", toxicity.toxicity(docs, labels).alias("p")).collect()
    assert len(got) == len(rows) and all(0 <= r["p"] <= 1 for r in got)
    high = {r["doc_id"] for r in got if r["p"] >= 0.7}
    assert high == {*range(0, 300, 10), None, 902}
    assert docs.select(toxicity.toxicity(docs, labels.limit(0))).distinct().count() == 1
    assert empty.select(toxicity.toxicity(empty, labels)).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer")
    spaces = spark.createDataFrame([(99, "a  b \n c   d\n\n e <|endoftext|> x "), (98, " lead"), (97, WORDS)], "doc_id long, text string")
    made = docs.select("doc_id", "text").union(spaces)
    files = token_files.write_token_files(made, path, f"file://{tmp_path}/t", length=64, batch_rows=4)
    got = token_files.read_token_files(spark, files).collect()
    whole = tokenizers.Tokenizer.from_file(path)
    ids = [whole.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in made.collect()]
    expected = [(r["doc_id"] if r["doc_id"] is not None else -1, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, i in zip(made.collect(), ids)]
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_tokens"], r["ids_crc32"]) for r in got) == sorted(expected)
    assert sorted(r["start"] for r in got)[-1] + min(r["n_tokens"] for r in got if r["start"] == max(x["start"] for x in got)) == sum(map(len, ids))
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, path, f"file://{tmp_path}/e")).count() == 0


def test_language_model_learns_a_text_that_all_documents_share(spark):
    # A made-up text; the order of its words is all there is to learn.
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), F.lit(_sentence(random.Random(8), 60)).alias("text"))
    for r in language_model.score_documents(docs, F.col("doc_id") % 10 == 0).where("held_out").limit(3).collect():
        assert r["score"] / r["n_tokens"] > r["base_score"] / r["n_tokens"] + 0.3


def test_language_model_base_matches_counts(docs, empty):
    got = language_model.score_documents(docs, F.col("doc_id") % 10 == 0).collect()
    rows = [((r["text"] or "").lower().split() + [None], r["doc_id"] is not None and r["doc_id"] % 10 == 0) for r in docs.collect()]
    count = Counter(w for words, held in rows if not held for w in words)
    total, distinct = sum(count.values()), len(count)
    base = sorted(round(float(sum(np.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)), 4) for words, _ in rows)
    assert sorted(round(r["base_score"], 4) for r in got) == base
    assert all(np.isfinite(r["score"]) and r["score"] < 0 and r["train_tokens"] == total for r in got)
    assert language_model.score_documents(empty, F.lit(False)).count() == 0
