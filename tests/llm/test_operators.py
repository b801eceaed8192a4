"""Training-data operators against brute force, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from shoplake.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    quality_rules,
    repeated_passages,
    shuffling,
    spot_signatures,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, node string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd white space, empty, null and very long ones."""
    base = prose(1, 300)
    near = base.split(" ")
    near[100] = "changed"
    return [
        base, base, " ".join(near), base.upper(), prose(2, 120) + "\n" + base[:900], None, "", " \t\n", "one two three",
        "a b c d e " * 40, "x" * 3000, prose(3, 20_000), "Éé ñandú ß 漢字 🙂 " * 30, "same line\nsame line\n\nlast",
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_measures_equal_a_count_by_hand(documents, texts):
    found = {r["doc_id"]: r for r in quality_rules.assess(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_repeat_words"], row["n_dup_lines"]) == (len(covered), len(lines) - len(set(lines)))
        assert not (row["base_failed"] and row["kept"])


def test_rule_accuracies_follow_agreement():
    names = ["a", "b", "c"]
    patterns = [(dict(a=1, b=1, c=0), 50), (dict(a=1, b=1, c=1), 800), (dict(a=0, b=0, c=1), 80), (dict(a=-1, b=-1, c=-1), 5)]
    model = quality_rules.estimate(patterns, names)
    assert quality_rules.posterior(model, dict(a=1, b=1, c=1)) > 0.9
    assert quality_rules.posterior(model, dict(a=0, b=0, c=1)) < 0.1


def test_near_duplicate_groups_equal_brute_force(documents, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(lower))
        sets.append({tuple(w)} if 0 < len(w) < 5 else {tuple(w[k : k + 5]) for k in range(len(w) - 4)})
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r["doc_id"]: r for r in near_duplicates.find_groups(documents).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.keep_one(documents).count() == len(set(group))


def test_corpus_keeps_one_of_copies_four_fifths_alike(spark):
    import corpus_pipeline

    copy, other = prose(1, 300).split(" "), prose(1, 300).split(" ")
    # 296 shingles each: six changed words leave 266 of 326 in common, eight leave 256 of 336.
    copy[20:140:20] = ["changed"] * 6
    other[150:270:15] = ["different"] * 8
    rows = spark.createDataFrame(list(enumerate([prose(1, 300), " ".join(copy), " ".join(other)])), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()) == [0, 2]


def test_repeated_passages_equal_brute_force(documents, texts, monkeypatch):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    for frequent in (repeated_passages.FREQUENT, 1):
        monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
        found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(documents, keep_bytes=True).collect()}
        for i, b in enumerate(raw):
            gone = np.zeros(len(b), bool)
            for k in range(len(b) - 399):
                if seen[b[k : k + 400]] > 1:
                    gone[k : k + 400] = True
            left = bytes(np.frombuffer(b, np.uint8)[~gone])
            assert (found[i]["n_removed"], found[i]["kept"]) == (int(gone.sum()), left)
            assert found[i]["kept_sha256"] == hashlib.sha256(left).hexdigest()


def test_packing_places_every_piece_once(documents, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(documents, ranks, capacity=64, keep_ids=True).collect()
    sequences, ids = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        ids[r["doc_id"]].append((r["start"], r["ids"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    encode = packing.encoder(ranks).encode_ordinary
    for i, text in enumerate(texts):
        assert [t for _, part in sorted(ids[i]) for t in part] == [*encode(text or ""), packing.END_TOKEN]


def test_packing_plan_is_close_to_full():
    rng = np.random.default_rng(1)
    histogram = np.bincount(np.clip(rng.gamma(2, 150, 50_000).astype(int), 1, 1024), minlength=1025)
    plan = packing.plan(histogram, 1024)
    used = np.zeros(1025, int)
    for lengths, n in zip(plan.lengths, plan.repeats, strict=True):
        assert sum(lengths) <= 1024
        np.add.at(used, list(lengths), n)
    assert (used == histogram).all()
    assert sum(plan.repeats) <= 1.01 * (histogram * np.arange(1025)).sum() / 1024 + 1


def test_packing_plan_fills_rooms_with_several_pieces():
    for histogram, sequences in (({600: 1000, 100: 4000}, 1000), ({600: 3, 100: 14}, 4), ({700: 5, 150: 9, 20: 7}, 5)):
        counts = np.zeros(1025, int)
        counts[list(histogram)] = list(histogram.values())
        plan = packing.plan(counts, 1024)
        used = np.zeros(1025, int)
        for lengths, n in zip(plan.lengths, plan.repeats, strict=True):
            assert sum(lengths) <= 1024
            np.add.at(used, list(lengths), n)
        assert (used == counts).all() and sum(plan.repeats) == sequences


def test_shuffle_is_whole_even_and_repeatable(documents, texts):
    def places():
        return {r["doc_id"]: (r["shard"], r["slot"], r["text"]) for r in shuffling.shuffle_into_shards(documents, 4, bucket_bytes=20_000).collect()}

    first = places()
    assert first == places()
    assert [first[i][2] for i in range(len(texts))] == texts
    sizes = collections.Counter(s for s, _, _ in first.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((s, k) for s, k, _ in first.values()) == [(s, k) for s in range(4) for k in range(sizes[s])]


def test_shuffle_spreads_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "same text " * 20)] * 600 + [(i, "other") for i in range(300)], "doc_id long, text string")
    assert shuffling.shuffle_into_shards(rows, 4, bucket_bytes=10_000).count() == 900


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # Made-up personal data.
    text = "Call +1 (377) 555-0271, pay 4111 1111 1111 1111 not 4111111111111112, from 56.187.231.175 on 2024-02-29."
    rows = spark.createDataFrame([(1, text), (2, "Again 4111111111111111"), (3, None), (4, ""), (5, "no data")], "doc_id long, text string")
    hidden = pseudonyms.replace_personal_data(rows, "key")
    new = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert re.sub(r"\d", "0", new[1]) .startswith("Call +0 (000) 000-0000, pay 0000 0000 0000 0000 not")
    assert "555-0271" not in new[1] and "4111 1111" not in new[1] and "4111111111111112" in new[1]
    assert re.search(r"pay ([\d ]{19})", new[1])[1].replace(" ", "") == new[2].split()[1]
    assert (new[3], new[4], new[5]) == (None, "", "no data")
    back = pseudonyms.replace_personal_data(hidden, "key", undo=True)
    assert {r["doc_id"]: r["text"] for r in back.collect()}[1] == text


def test_pseudonyms_find_cards_beside_other_numbers(spark):
    # Made-up personal data around card numbers published for testing.
    texts = [
        "4111 1111 1111 1111 123", "4111 1111 1111 1111 05/27", "12 4111 1111 1111 1111", "12 4111111111111111 99",
        "3782 822463 10005 1234", "41111111 11111111 123", "4111-1111-1111-1111 377-555-0271", "7 4111 1111 1111 1111 2024-02-29 5",
        "4111 1111 1111 1111 5500 0000 0000 0004", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "4111 1111 1111 1111 5th",
    ]
    secrets = ["4111111111111111", "378282246310005", "5500000000000004", "3775550271", "20240229"]
    rows = spark.createDataFrame(list(enumerate([*texts, "1 2 3 " * 5000, "1234 " * 3000, "7" * 5000])), "doc_id long, text string").coalesce(1)
    hidden = pseudonyms.replace_personal_data(rows, "key")
    new = {r["doc_id"]: r["text"] for r in hidden.collect()}
    for i, text in enumerate(texts):
        assert re.sub(r"\d", "0", new[i]) == re.sub(r"\d", "0", text)
        assert not any(s in re.sub(r"\D", "", new[i]) for s in secrets), (text, new[i])
    assert new[0].endswith(" 123") and new[2].startswith("12 ") and new[0][:19] == new[2][3:]
    back = {r["doc_id"]: r["text"] for r in pseudonyms.replace_personal_data(hidden, "key", undo=True).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_pseudonyms_cover_phone_forms_and_month_first_dates(spark):
    # Made-up numbers and dates.
    phones = ["+14155550123", "4155550123", "(415) 555-0123", "+1 415 555 0123", "415-555-0123"]
    hidden_too = [
        "+919876543210", "+91 98765 43210", "+44 20 7946 0958", "+44 7911 123456", "+4930123456789", "+91-98765-43210 12",
        "12/31/2024", "02/29/2024", "01/13/1900", "31/12/2024", "phone no. 4155550123", "12 4155550123 99",
    ]
    stay = ["order 4155550123", "Order number: 4155550123", "#4155550123", "1700000000", "13/32/2024", "02/29/2023", "12/31/1850"]
    texts = [*phones, *hidden_too, *stay]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    hidden = pseudonyms.replace_personal_data(rows, "key")
    new = [r["text"] for r in hidden.orderBy("doc_id").collect()]
    assert [re.sub(r"\d", "0", t) for t in new] == [re.sub(r"\d", "0", t) for t in texts]
    assert len({re.sub(r"\D", "", t)[-10:] for t in new[: len(phones)]}) == 1
    changed = [a != b for a, b in zip(texts, new, strict=True)]
    assert changed == [True] * len(phones + hidden_too) + [False] * len(stay)
    assert new[10].endswith(" 12")
    back = pseudonyms.replace_personal_data(hidden, "key", undo=True).orderBy("doc_id").collect()
    assert [r["text"] for r in back] == texts


def test_raking_meets_all_marginals():
    import pandas as pd

    rng = np.random.default_rng(2)
    cells = pd.DataFrame([(a, b, c, rng.integers(1, 1000)) for a in "xyz" for b in "pq" for c in "mn"], columns=["source", "lang", "topic", "tokens"])
    targets = {"source": {"x": 0.5, "y": 0.3, "z": 0.2}, "lang": {"p": 0.6, "q": 0.4}, "topic": {"m": 0.5, "n": 0.5}}
    mass = mixing.rake(cells, targets)
    for name, target in targets.items():
        assert cells.assign(m=mass).groupby(name)["m"].sum().to_dict() == pytest.approx(target, abs=1e-6)
    chance = mixing.probabilities(cells["tokens"].to_numpy(float), mass, 0.5)
    assert (chance * cells["tokens"]).sum() == pytest.approx(0.5 * cells["tokens"].sum())


def test_mixing_keeps_null_categories(documents):
    everything = mixing.mix(documents, fraction=1.0)
    assert everything.count() == documents.count()


def test_mixing_uses_the_own_topic_and_keeps_clashing_columns(spark):
    rows = [(i, "some words", "web", "en", "sport" if i % 4 else "news", "kept", 7) for i in range(400)]
    rows += [(1000 + i, "some words", "other", "en", None, None, None) for i in range(100)]
    columns = "doc_id long, text string, source string, lang string, topic string, tokens string, probability int"
    frame = spark.createDataFrame(rows, columns)
    mixed = mixing.mix(frame, fraction=0.5)
    assert mixed.columns == [*frame.columns, "_topic", "_tokens", "_probability"]
    found = mixed.toPandas()
    assert mixed.select(*frame.columns).exceptAll(frame).isEmpty()
    assert (found["_topic"].dropna() == found["topic"].dropna()).all()
    chance = found.groupby(found["topic"].fillna("none"))["_probability"].first()
    assert chance["news"] > chance["sport"]
    # A source called "other" shares its target with unnamed sources and is counted once.
    cells = frame.groupBy("source", "lang", "topic").count().withColumnRenamed("count", "tokens")
    share = mixing.fit(cells).cells.groupby("source")["share"].sum()
    assert share["other"] / share.sum() == pytest.approx(0.2)


def test_fingerprints_tell_edits_from_other_texts(spark, texts):
    from pyspark.sql import functions as F

    base = "the cat sat on a mat and " + prose(1, 300)
    rows = [(base, base), (base, base.upper()), (base, base[:1200] + prose(9, 40)), (base, prose(8, 300)), ("", ""), ("", base), ("###", "###")]
    frame = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    likeness = spot_signatures.likeness(spot_signatures.fingerprint(F.col("a")), spot_signatures.fingerprint(F.col("b")))
    same, case, edited, other, empty, one_empty, marks = [r[0] for r in frame.select(likeness).collect()]
    assert (same, case, empty, one_empty, marks) == (1.0, 1.0, 1.0, 0.0, 1.0)
    assert edited > 0.4 > other


def test_toxicity_finds_unseen_misspellings(spark, documents):
    # Mild made-up insults in made-up prose.
    texts = [prose(i, 60) + (" you worthless " if i % 2 else " ") + prose(i + 1000, 30) for i in range(400)]
    model = toxicity.train(texts, np.arange(400) % 2)
    scores = toxicity.score_texts(model, [prose(5000, 50) + " worthles " + prose(5001, 9), prose(5002, 60), ""])
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] < 0.5
    scored = toxicity.score(documents, model).collect()
    assert len(scored) == documents.count() and all(0 <= r["score"] <= 1 for r in scored)


def test_clean_text_stays_clean_at_any_length():
    # Mild made-up insults in made-up prose.
    texts = [prose(i, 60) + (" you worthless " if i % 2 else " ") + prose(i + 1000, 30) for i in range(400)]
    model = toxicity.train(texts, np.arange(400) % 2)
    clean = [t for t in texts[::2] if toxicity.score_texts(model, [t])[0] < 0.02][:50]
    once, often, insult = toxicity.score_texts(model, [clean[0], " ".join(clean * 40), " ".join(clean * 40) + " you worthless "])
    assert len(clean) == 50 and once < 0.05 and often < 0.1 and insult > 0.5


def test_language_filters_name_the_language(documents):
    english, german = "the weather is nice and the people are out", "das wetter ist schön und die leute sind draußen"
    filters = language.build([english, english, german, german], ["en", "en", "de", "de"])
    names, scores = language.identify_texts(filters, ["the people and the weather", "die leute und das wetter", "123 !?", ""])
    assert names == ["en", "de", language.UNKNOWN, language.UNKNOWN] and scores[2] == 0
    found = language.identify(documents, filters)
    assert found.count() == documents.count() and "lang_pred" in found.columns


def test_empty_tables(documents):
    none = documents.limit(0)
    assert quality_rules.assess(none).count() == 0
    assert near_duplicates.find_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert shuffling.shuffle_into_shards(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert pseudonyms.replace_personal_data(none, "k").count() == 0
    assert packing.pack_documents(none).count() == 0
