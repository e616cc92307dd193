import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import fingerprints, language, line_dedup, mixing, near_duplicates, outliers, quality

# Made-up rows that every operator must take: no text, blank text, nulls in all columns, repeats.
ODD_ROWS = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, "one", None, "a"), (4, "one", None, "a"), (None, "one two", "en", "b")]


DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioutnrsl")


def prose(rng: random.Random, length: int, vocabulary: int = 5_000) -> str:
    """Invented words in random order."""
    return " ".join("w" + str(rng.randrange(vocabulary)).translate(DIGITS_TO_LETTERS) for _ in range(length))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


# --- near duplicates

def brute_force_groups(rows, length):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        width = min(length, len(words))
        sets[doc_id] = {tuple(words[at : at + width]) for at in range(len(words) - width + 1)} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {doc_id: new if found == old else found for doc_id, found in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in sets}


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicate_groups_equal_brute_force(documents, length):
    rng = random.Random(length)
    base, other = prose(rng, 200), prose(rng, 60)
    texts = [None, "", "one", "ONE", "two words", prose(rng, 20_000), "Ünlü É", "ünlü é"]
    texts += [base] * 5 + [edited(rng, base, rng.randrange(12)) for _ in range(40)]
    # A chain in which only neighbours are alike.
    for _ in range(12):
        other = edited(rng, other, 2)
        texts.append(other)
    # Copies that lost or gained an end, and a variant of the base with copies of its own.
    texts += [" ".join(base.split()[: rng.randrange(120, 200)]) for _ in range(15)] + [base + " " + prose(rng, rng.randrange(10, 80)) for _ in range(8)]
    variant = edited(rng, base, 25)
    texts += [edited(rng, variant, rng.randrange(12)) for _ in range(25)]
    # Texts of shared passages and some words of their own.
    passages = [prose(rng, 30) for _ in range(3)]
    texts += [" ".join([*rng.sample(passages, 2), prose(rng, rng.randrange(2, 20))]) for _ in range(30)]
    texts += [prose(rng, rng.randrange(1, 80), 30) for _ in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = near_duplicates.group_near_duplicates(documents(rows), length).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in got} == brute_force_groups(rows, length)


def test_copies_of_an_absent_original_do_not_meet_on_its_text(documents, monkeypatch):
    rng = random.Random(3)
    original = prose(rng, 150)
    rows = list(enumerate(edited(rng, original, rng.randrange(2, 7)) for _ in range(60)))
    index, built = near_duplicates._rarest_extras, []
    monkeypatch.setattr(near_duplicates, "_rarest_extras", lambda *given: built.append(index(*given)) or built[-1])
    got = near_duplicates.group_near_duplicates(documents(rows)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in got} == brute_force_groups(rows, 5)
    # Each copy lost some of the original's words, which nearly all others hold.
    assert max((row["count"] for row in built[0].groupBy("pivot", "shingle").count().collect()), default=0) <= 30


def test_carriers_of_a_passage_are_not_paired_when_their_own_edits_keep_them_apart(documents, monkeypatch):
    rng = random.Random(4)
    original, passage = prose(rng, 150), prose(rng, 40)
    texts = [original] + [edited(rng, original, rng.randrange(1, 4)) for _ in range(60)]
    texts += [edited(rng, original, rng.randrange(5, 8)) + " " + passage for _ in range(40)]
    rows = list(enumerate(texts))
    join, built = near_duplicates._sharing_pairs, []
    monkeypatch.setattr(near_duplicates, "_sharing_pairs", lambda *given: built.append(join(*given)) or built[-1])
    got = near_duplicates.group_near_duplicates(documents(rows)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in got} == brute_force_groups(rows, 5)
    # Every two of the 40 carriers share more than 30 shingles of the passage.
    assert built[0].count() < 40 * 30


def test_tiny_texts_are_linked_without_a_common_band(documents):
    text = "w383 w426 w699 w404 w76 w423"
    shorter = text.rsplit(" ", 1)[0]
    left, right = near_duplicates.signatures([near_duplicates.shingle_set(value, 2) for value in (text, shorter)])
    bands = (left == right)[: near_duplicates.BANDS * near_duplicates.BAND_ROWS].reshape(near_duplicates.BANDS, -1)
    assert not bands.all(axis=1).any()
    got = near_duplicates.group_near_duplicates(documents([(1, text), (2, shorter), (3, "a b c d e f")]), 2).collect()
    assert {row.doc_id: row.component_id for row in got} == {1: 1, 2: 1, 3: 3}


def test_components_of_chains_rings_and_hubs(spark):
    rng = random.Random(1)
    links = [(at, at + 1) for at in range(100, 160)] + [(at, 200 + (at - 199) % 20) for at in range(200, 220)] + [(999, at) for at in range(300, 400)]
    rng.shuffle(links)
    found = near_duplicates.smallest_reachable(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert len(found) == len({row.id for row in found}) == 61 + 20 + 101
    assert all(row.component == (100 if row.id <= 160 else 200 if row.id < 220 else 300) for row in found)


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(3)
    gaps = []
    for size in (10, 100, 2_000):
        for _ in range(20):
            shared = rng.integers(0, 2**63, size, dtype=np.uint64)
            sets = [np.unique(np.concatenate([shared, rng.integers(0, 2**63, size // 4, dtype=np.uint64)])) for _ in range(2)]
            left, right = near_duplicates.signatures(sets)
            gaps.append((left == right).mean() - len(np.intersect1d(*sets)) / len(np.union1d(*sets)))
    assert abs(np.mean(gaps)) < 0.015 and np.std(gaps) < 0.05


def test_near_duplicates_of_odd_and_empty_tables(documents):
    got = near_duplicates.group_near_duplicates(documents(ODD_ROWS).withColumn("component", F.lit(1)))
    assert sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in got.collect()) == [
        (0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (4, 4, True)]
    assert near_duplicates.group_near_duplicates(documents([])).count() == 0


# --- fingerprints

def test_fingerprints_estimate_similarity_and_pair_documents_in_order(documents):
    rng = random.Random(5)
    rows = [(3 * at, prose(rng, 300)) for at in range(40)] + [(1, ""), (2, None), (4, "Größe 🙂 a b c d"), (5, "x" * 9)]
    got = {row.doc_id: row for row in fingerprints.edited_likeness(documents(rows)).collect()}
    ordered = sorted(rows, reverse=True)
    import hashlib

    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        tail = len(text) // 3
        expected = text[: len(text) - tail] + after[:tail]
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), hashlib.sha256(expected.encode()).hexdigest())
    long = [got[3 * at] for at in range(1, 40)]
    assert abs(np.mean([row.near_edited for row in long]) - 0.5) < 0.03
    assert max(row.near_next for row in long) < 0.1


def test_equal_texts_have_equal_fingerprints(documents):
    got = documents([*ODD_ROWS, (9, "a b c d e f g"), (10, "a  b c\nd e f g")]).select("text", fingerprints.fingerprint("text").alias("print"))
    by_text = {(row.text or "").strip() and " ".join(row.text.split()): set() for row in got.collect()}
    for row in got.collect():
        by_text[(row.text or "").strip() and " ".join(row.text.split())].add(row.print)
    assert all(len(found) == 1 for found in by_text.values()) and len(set().union(*by_text.values())) == len(by_text)
    assert fingerprints.edited_likeness(documents([])).count() == 0
    assert fingerprints.edited_likeness(documents(ODD_ROWS)).count() == len(ODD_ROWS)


# --- line deduplication

def test_only_lines_that_spread_over_sites_in_new_surroundings_go(documents):
    licence, article = "All rights reserved by us.", "\n".join(f"article line {at}" for at in range(20))
    rows = [(at, f"opening {at}\n{licence}\nclosing {at}", "en", f"site{at % 6}") for at in range(60)]
    rows += [(100 + at, article, "en", f"site{at % 6}") for at in range(30)]
    rows += [(200 + at, f"first {at}\nfour sites only\nlast {at}", "en", f"site{at % 4}") for at in range(12)]
    rows += [(300 + at, f"first {at}\nfive sites\n\nlast {at}", "en", f"site{at % 5}") for at in range(15)]
    got = {row.doc_id: row for row in line_dedup.remove_boilerplate(documents(rows).withColumn("removed_lines", F.lit("x"))).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _, _ in rows:
        expected = text.replace(f"\n{licence}", "").replace("\nfive sites", "")
        assert (got[doc_id].text, got[doc_id].removed_lines) == (expected, int(doc_id < 60 or doc_id >= 300))


def test_copies_of_a_document_do_not_save_its_boilerplate(documents):
    licence = "All rights reserved by us."
    rows = [(at, f"opening {at}\n{licence}\nclosing {at}", "en", f"site{at % 6}") for at in range(12)]
    rows += [(100 + at, rows[0][1], "en", f"site{at % 6}") for at in range(80)]
    # One site's own heading stays, although an article that was copied to all sites has it, too.
    rows += [(200 + at, "Summary\nthe copied article", "en", f"site{at % 6}") for at in range(12)]
    rows += [(300 + at, f"Summary\nreport {at}", "en", "site1") for at in range(12)]
    got = {row.doc_id: row.text for row in line_dedup.remove_boilerplate(documents(rows)).collect()}
    assert got == {doc_id: text.replace(f"\n{licence}", "") for doc_id, text, _, _ in rows}


def test_shared_passages_go_whole_and_edited_copies_stay(documents):
    rng = random.Random(6)
    passage = "We use cookies.\nThey remember your choices.\n\nYou can refuse them.\nRead our policy."
    rows = [(at, f"opening {at}\n{passage}\nclosing {at}", "en", f"site{at % 6}") for at in range(30)]
    rows += [(100 + at, f"story {at}\n{passage}", "en", f"site{at % 6}") for at in range(30)]
    article = [prose(rng, 20) for _ in range(8)]
    for at in range(60):
        copy = list(article)
        for line in rng.sample(range(8), 2):
            copy[line] = edited(rng, copy[line], 1)
        rows.append((200 + at, "\n".join(copy), "en", f"site{at % 6}"))
    got = {row.doc_id: row.text for row in line_dedup.remove_boilerplate(documents(rows)).collect()}
    for doc_id, text, _, _ in rows:
        assert [line for line in got[doc_id].split("\n") if line] == [line for line in text.replace(passage, "").split("\n") if line]


def test_line_dedup_of_odd_and_empty_tables(documents):
    key = lambda row: (row.doc_id or 0, row.text or "")
    got = sorted(line_dedup.remove_boilerplate(documents(ODD_ROWS)).collect(), key=key)
    assert [(row.doc_id, row.text) for row in got] == [(row.doc_id, row.text) for row in sorted(documents(ODD_ROWS).collect(), key=key)]
    assert line_dedup.remove_boilerplate(documents([])).count() == 0


# --- mixing

def expected_targets(sizes):
    """Share by weight; cap, and reshare what is left until no source is above its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: at % 3 + 1 for at, name in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {name: left * weight[name] / sum(weight[other] for other in free) for name in free}
        over = {name for name in free if share[name] > 3 * sizes[name]}
        if not over:
            return target | share
        target |= {name: 3.0 * sizes[name] for name in over}
        left -= sum(target[name] for name in over)
        free -= over
    return target


def test_mix_meets_each_target_exactly_and_reruns_agree(documents):
    rng = random.Random(7)
    rows = [(at, prose(rng, rng.randrange(200)), "en", rng.choice(["a", "a", "a", "a", "b", "c", "d"])) for at in range(400)]
    rows += [(1000, "tiny source", "en", "e"), (1001, "none named", "en", None), (1002, None, "en", "f"), (1003, prose(rng, 20_000), "en", "c")]
    got = mixing.taken_words(documents(rows)).collect()
    sizes, taken = Counter(), Counter()
    source_of = {row[0]: row[3] for row in rows}
    for doc_id, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes)
    for row in got:
        source = source_of[row.doc_id]
        taken[source] += row.taken
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source]) and 0 <= row.taken <= 3 * row.size
    assert len(got) == len(rows) and all(abs(taken[source] - targets[source]) <= 0.5 for source in sizes)
    assert sorted(mixing.taken_words(documents(rows).repartition(7)).collect()) == sorted(got)


def test_mixed_documents_repeat_whole(documents):
    docs = documents([*ODD_ROWS, (8, "a b c d", "en", "c"), (9, "a b", "en", "c")])
    mixed = mixing.mix_sources(docs, mixing.count_words("text"), F.col("position") + 1)
    copies = {row.doc_id: row.epochs + (row.last_words > 0) for row in mixed.collect()}
    found = Counter(row.doc_id for row in mixing.repeat_documents(docs, mixed).collect())
    assert found == Counter({doc_id: copies[doc_id] * (2 if doc_id == 4 else 1) for doc_id in copies if doc_id is not None and copies[doc_id]} | {None: 1})
    assert mixing.taken_words(documents([])).count() == 0


# --- quality rules and classifier

def counted(text):
    words = (text or "").translate(dict.fromkeys([0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0], "x")).split()
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + step for at, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip()]
    return len(words), sum(map(len, words)), sum((text or "").count(mark) for mark in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_a_plain_count(documents):
    rng = random.Random(9)
    texts = [None, "", "a", "a a", "a a a", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "#1 <b> | é🙂", "\x0b a\x0cb\r\n"]
    texts += [prose(rng, rng.randrange(3, 300), rng.choice([2, 5, 40])) for _ in range(60)]
    got = {row.doc_id: row for row in outliers.text_statistics(documents(list(enumerate(texts)))).collect()}
    for doc_id, text in enumerate(texts):
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counted(text), text


def junk_and_prose(rng):
    """Made-up clean prose, and junk of two kinds: symbols stuck to words, and capitals throughout."""
    rows, bad = [], set()
    for at in range(600):
        text = prose(rng, rng.randrange(60, 400))
        if at % 10 == 0:
            bad.add(at)
            text = text.upper() if at % 20 else " ".join(word + "###" for word in text.split())
        rows.append((at, text, "en" if at % 3 else None, f"site{at % 4}"))
    return rows, bad


def test_quality_rules_reject_junk_only(documents):
    rows, bad = junk_and_prose(random.Random(11))
    got = outliers.judge_documents(documents([*rows, *[(1000 + (doc_id or 0), *rest) for doc_id, *rest in ODD_ROWS]])).collect()
    assert {row.doc_id for row in got if not row.kept and row.doc_id < 1000} == bad
    assert len(got) == len(rows) + len(ODD_ROWS) and all(row.base_failed and not row.kept for row in got if row.doc_id >= 1000)
    assert outliers.judge_documents(documents([])).count() == 0


def test_quality_classifier_learns_junk_from_a_few_labels(spark, documents):
    rows, bad = junk_and_prose(random.Random(12))
    labels = spark.createDataFrame([(at, int(at not in bad)) for at in range(0, 600, 2)] + [(1, None)], "doc_id long, quality int")
    got = quality.classify_quality(documents(rows), labels).collect()
    assert {row.doc_id for row in got if not row.kept} == bad
    odd = quality.classify_quality(documents(ODD_ROWS), labels).collect()
    assert len(odd) == len(ODD_ROWS) and all(row.quality is not None for row in odd)
    # Texts without words say nothing themselves and stand as their section does.
    wordless = quality.classify_quality(documents(rows + [(9_000 + at, text) for at, text in enumerate([None, "", " \n"])]), labels).where("doc_id >= 9000").collect()
    assert all(row.evidence == 0 and row.kept and abs(row.quality - row.section_quality) < 1e-9 for row in wordless)
    assert all(row.kept for row in quality.classify_quality(documents(rows), labels.limit(0)).collect())
    assert quality.classify_quality(documents([]), labels).count() == 0


def test_learning_words_moves_no_text(spark, documents):
    labels = spark.createDataFrame([(at, at % 2) for at in range(50)], "doc_id long, quality int")
    held = quality.groups_of_teachers(documents([(at, "one two two") for at in range(50)]), labels.hint("merge"))
    plan = held._jdf.queryExecution().optimizedPlan()
    joined = plan.toString().split("Join Inner")[1].splitlines()[1]
    assert "AS groups" in joined and "[doc_id" in joined
    assert held.groupBy("quality", "group").count().where("group = -1").agg({"count": "sum"}).first()[0] * 3 == held.count()


def test_quality_classifier_tells_texts_apart_by_their_words(spark, documents):
    """Made-up good and bad texts of one shape, which differ in a fifth of their words only; a third has labels."""
    rng = random.Random(12)
    text = lambda kind: " ".join(f"{kind if rng.random() < 0.2 else 'w'}{rng.randrange(300)}" for _ in range(120))
    rows = [(at, text("g" if at % 2 else "b")) for at in range(600)]
    labels = spark.createDataFrame([(at, at % 2) for at in range(200)], "doc_id long, quality int")
    got = quality.classify_quality(documents(rows), labels).where("doc_id >= 200").collect()
    assert len(got) == 400 and sum(row.kept == bool(row.doc_id % 2) for row in got) >= 396


# --- language

def test_phrases_are_the_longest_substrings():
    automaton = language.suffix_automaton("abcabd")
    assert [language.count_phrases(text, automaton) for text in ("", "abcabd", "cab", "abab", "zab", "dd", "zz")] == [0, 1, 1, 2, 2, 2, 2]
    rng = random.Random(2)
    sample = "".join(rng.choice("abc") for _ in range(300))
    for _ in range(200):
        text, phrases = "".join(rng.choice("abcd") for _ in range(30)), 0
        rest = text
        while rest:
            length = max((n for n in range(1, len(rest) + 1) if rest[:n] in sample), default=1)
            rest, phrases = rest[length:], phrases + 1
        assert language.count_phrases(text, language.suffix_automaton(sample)) == phrases


def test_texts_parsed_side_by_side_equal_one_after_another():
    rng = random.Random(6)
    samples = [bytes(rng.choices(b"abcd ", k=300)), "é à b ".encode() * 9]
    texts = [b"", b"zz", "é à bé".encode(), *(bytes(rng.choices(b"abcdz ", k=rng.randrange(3_000))) for _ in range(20))]
    automata = [language.suffix_automaton(sample) for sample in samples]
    parts = [[text[at : at + language.PART_BYTES] for at in range(0, len(text), language.PART_BYTES)] for text in texts]
    expected = [[sum(language.count_phrases(part, automaton) for part in own) for automaton in automata] for own in parts]
    assert language.Parser(samples).count(texts).tolist() == expected


def test_a_language_with_little_labelled_text_is_found(documents):
    """Made-up languages of the same letters; one has three short labelled texts only."""
    rng = random.Random(5)
    syllables = {"aa": ["ko", "ri", "ta", "mu"], "bb": ["ok", "ir", "at", "um", "kt"]}
    text = lambda name: " ".join("".join(rng.choices(syllables[name], k=3)) for _ in range(40))
    rows = [(at, text("aa"), "aa", "s") for at in range(300)] + [(1_000 + at, text("bb"), "bb" if at < 9 else None, "s") for at in range(100)]
    got = {row.doc_id: row.lang_pred for row in language.predict_held_out(documents(rows)).collect()}
    assert all(got[doc_id] == ("aa" if doc_id < 1_000 else "bb") for doc_id, *_ in rows)


def test_languages_of_held_out_documents(documents):
    """Two made-up languages that share letters but not syllables."""
    rng = random.Random(4)
    syllables = {"aa": ["ko", "ri", "ta", "mu"], "bb": ["kur", "tim", "ora", "muk"]}
    rows = []
    for at in range(200):
        name = "aa" if at % 2 else "bb"
        rows.append((at, " ".join("".join(rng.choices(syllables[name], k=rng.randrange(2, 5))) for _ in range(30)), name, "s"))
    got = {row.doc_id: row for row in language.predict_held_out(documents([*rows, (900, None), (901, "12 !"), (902, ""), (903, "½ ² _")])).collect()}
    assert all(got[doc_id].lang_pred == name for doc_id, _, name, _ in rows) and any(row.held_out for row in got.values())
    assert [got[doc_id].lang_pred for doc_id in (900, 901, 902, 903)] == ["und"] * 4
    assert language.predict_held_out(documents([])).count() == 0
    assert {row.lang_pred for row in language.predict_held_out(documents([(1, "text", None, "s")])).collect()} == {"und"}
