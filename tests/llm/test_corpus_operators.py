"""The corpus operators against brute force, round trips and held-out texts.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import (decontamination, grading, language_id, licenses, near_duplicates, packing, quality_rules, quotations,
                          sharding, suffix_tree)
from starmart.llm.components import components

VOCABULARY = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def made_up(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, null, empty, blank, very long, repeated and non-ASCII texts, with columns named like results."""
    texts = [made_up(40 + i, i) for i in range(40)]
    texts += [None, "", " \n\t ", "one", texts[3], texts[3], made_up(30_000, 99), "É" * 50 + " ünï cödé", "again and " * 60]
    rows = [(i, text, "en", "kept", 7, -1) for i, text in enumerate(texts)] + [(5, texts[5], None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, fp long, matches int").repartition(3).cache()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_ledger_measures_by_definition(docs):
    ledger = by_id(quality_rules.rule_ledger(docs))
    for row in docs.collect():
        words = (row["text"] or "").split()
        covered = {i + k for i in range(len(words) - 4) for k in range(5) if len(words) < 500
                   and sum(words[j:j + 5] == words[i:i + 5] for j in range(len(words) - 4)) > 1}
        got = ledger[row["doc_id"]]
        assert (got["n_words"], got["word_chars"]) == (len(words), sum(map(len, words)))
        assert len(words) >= 500 or got["n_repeat_words"] == len(covered)
    kept = quality_rules.keep_good_quality(docs)
    assert kept.columns == docs.columns
    passing = [r for r in ledger.values() if r["failures"] == 0]
    assert kept.select("doc_id").distinct().count() == len(passing) > 30
    effects = {r["rule"]: r for r in quality_rules.ablations(quality_rules.rule_ledger(docs)).collect()}
    assert effects["too_few_words"]["failed"] == 5 and effects["repeated_passages"]["only"] >= 1


def test_benchmark_matches_equal_a_plain_search(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    items = spark.createDataFrame([(1, " ".join(texts[4].split()[5:25])), (2, "Pi, RHO!"), (3, None), (None, ""), (12, made_up(15, 1000)),
                                   (20, texts[7].upper())], "item_id long, text string")
    windows = {}
    for item in items.collect():
        words = decontamination.match_words(item["text"])
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item["item_id"]))
    for block_bytes in (10**6, 60):
        found = decontamination.with_matches(docs, items, "hits", block_bytes=block_bytes).collect()
        assert len(found) == docs.count()
        for row in found:
            words, hit, ids = decontamination.match_words(row["text"]), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if own := windows.get(tuple(words[i:i + size])):
                        hit.update(range(i, i + size))
                        ids |= own
            assert {i for s in row["hits"]["spans"] for i in range(s["start"], s["end"])} == hit
            assert set(row["hits"]["items"]) == ids and row["hits"]["n_words"] == len(words)
    assert decontamination.keep_uncontaminated(docs, items.limit(0)).count() == docs.count()


def test_near_duplicates_equal_all_pairs(spark, docs):
    groups = near_duplicates.duplicate_groups(docs).collect()
    prints = {r["doc_id"]: r["fp"] % 2**64 for r in groups}
    for row in docs.collect():
        words = (row["text"] or "").lower().encode().split() if (row["text"] or "").isascii() else None
        if words is None:
            continue
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        assert prints[row["doc_id"]] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert by_id(near_duplicates.duplicate_groups(docs))[44]["component_id"] == 3
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.count() == len({r["component_id"] for r in groups}) and kept.columns == docs.columns


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, bits):
    draw = random.Random(bits)
    base = [draw.getrandbits(63) for _ in range(6)]
    prints = sorted({b ^ sum(1 << draw.randrange(63) for _ in range(draw.randrange(5))) for b in base for _ in range(12)})
    group = {p: p for p in prints}

    def root(p):
        return p if group[p] == p else root(group[p])

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= bits:
            x, y = sorted((root(a), root(b)))
            group[y] = x
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), bits)
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_packing_is_exact_and_tight(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    odd = ["don't WE'LL a\x1cb  c\xa0d", "İstanbul ǅ ẞ ΟΔΟΣ 'S’s", "中文 é x\u0085y", "<|endoftext|> 123 ... !?",
           "word\r\nnext\r\n", "word\t next\v \f x", "end<|endoftext|>\r\n<|startoftext|> <|ENDOFTEXT|>"]
    for text in odd:
        assert np.frombuffer(packing.worker_tokenizer(path).encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(docs, path, most_tokens=512, group_pieces=1000).collect()
    places: dict[int, list] = {}
    for p in pieces:
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
        assert sum(n for _, n in own) <= 512
    assert len(places) <= sum(p["length"] for p in pieces) / 512 * 1.05 + 1
    text = docs.where("doc_id = 46").first()["text"]
    ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
    own = sorted((p for p in pieces if p["doc_id"] == 46), key=lambda p: p["piece"])
    assert [p["ids_crc32"] for p in own] == [zlib.crc32(ids[i:i + 512].tobytes()) for i in range(0, len(ids), 512)]


def test_best_fit_respects_every_capacity():
    lengths = np.array([90, 60, 50, 40, 10, 10, 5, 5, 5, 5])
    sequence, _ = packing.best_fit(lengths, np.array([100, 3, 10_000]), np.array([1.0, 0.5, 0.5]))
    for number in set(sequence.tolist()):
        own = lengths[sequence == number]
        assert own.sum() <= 100 and len(own) <= 3 and (own ** 2).sum() <= 10_000


def test_shards_are_even_whole_and_gapless(spark, docs):
    rows = sharding.shard_documents(docs.where("doc_id != 46"), 4).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count() - 1
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert len({r["shard"] for r in rows if r["doc_id"] in (3, 44, 45)}) == 1
    sized = spark.createDataFrame([(i, s) for i, s in enumerate([7, 2, 5, 10, 8])], "group int, size long")
    assert sharding.shard_cuts(sized, 2) == [3]
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_license_notices(spark):
    texts = [(1, "text\nLicensed under the  APACHE license, version 2.0!\nmore"), (2, "released under the mit license"), (3, None),
             (4, "the license of the city was under the bridge"), (5, "")]
    found = licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r["doc_id"], r["line"], r["license"]) for r in found.collect()} == {(1, 2, "Apache-2.0"), (2, 1, "MIT")}


def test_languages_and_grades_of_held_out_texts(spark):
    def sentence(syllables: str, seed: int, extra: str = "") -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables.split(), k=3)) for _ in range(40)) + extra

    kinds = {"aa": "ka to mi ra", "bb": "sch ung lich ter"}
    rows = [(i, sentence(kinds[lang], i, " rubbish" * (i % 3 == 0)), lang, 0 if i % 3 == 0 else 1 + i % 3 // 2)
            for i, lang in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, grade int")
    models = language_id.fit(docs.where("doc_id < 200"))
    found = by_id(language_id.identify(docs.select("doc_id", "text").unionAll(spark.createDataFrame([(900, None), (901, "12 …")], "a long, b string")), models))
    assert all(found[i]["lang"] == lang for i, _, lang, _ in rows)
    assert found[900]["lang"] == found[901]["lang"] == "und" and not found[900]["accepted"]
    assert language_id.identify(docs, language_id.fit(docs.limit(0))).where("lang != 'und'").count() == 0
    graded = by_id(grading.grade_documents(docs, grading.fit(docs.where("doc_id < 200"), 3), wanted=1))
    assert all(graded[i]["kept"] == (grade > 0) for i, _, _, grade in rows if i >= 200)


def test_suffix_tree_scores(docs):
    rows = by_id(suffix_tree.score_documents(docs, docs.where("doc_id % 2 = 0")))
    counts: dict[bytes, int] = {}
    for r in docs.where("doc_id % 2 = 0").collect():
        for word in suffix_tree.tokens(r["text"]):
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for r in docs.collect():
        words = suffix_tree.tokens(r["text"])
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        got = rows[r["doc_id"]]
        assert got["base_score"] == pytest.approx(base) and got["n_known"] == sum(w in counts for w in words)
        assert got["train_tokens"] == total and got["score"] < 0


def test_replies_follow_their_quotations(spark):
    rows = [(1, 0, "a", "First point.\nSecond point."), (1, 1, "b", "> first  point\nI agree."), (1, 2, "a", "> I agree.\n>> First point.\nGood."),
            (1, 3, "c", "> Second point.\nNo."), (2, 0, "a", None), (2, 1, "b", "> First point.\nElsewhere"), (None, 5, "x", "alone")]
    found = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    got = {(r["conv_id"], r["turn"]): (r["text"], r["parent_turn"], r["root_turn"], r["depth"]) for r in found}
    assert got == {(1, 0): ("First point.\nSecond point.", None, 0, 0), (1, 1): ("I agree.", 0, 0, 1), (1, 2): ("Good.", 1, 0, 2),
                   (1, 3): ("No.", 0, 0, 1), (2, 0): (None, None, 0, 0), (2, 1): ("Elsewhere", None, 1, 0), (None, 5): ("alone", None, 5, 0)}
