"""The corpus operators on small made-up documents, against brute force, round trips and the libraries themselves."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from bourse.llm import repeated_passages
from bourse.llm.decontamination import benchmark_passages
from bourse.llm.exact_dedup import exact_duplicates
from bourse.llm.language_id import fit_language_filters, predict_language
from bourse.llm.ngram_join import choose_bands, connected_groups, similar_documents
from bourse.llm.piece_codec import PieceCodec, PieceEncoder, decode_pieces, encode_pieces
from bourse.llm.pseudonyms import permute_characters, permute_number, pseudonymize
from bourse.llm.quality import VIEWS, fit_quality, score_quality, surest_rows
from bourse.llm.remembered import Remembered
from bourse.llm.repeated_passages import remove_repeated_passages
from bourse.llm.token_files import read_token_files, write_token_files
from bourse.llm.toxicity import LetterModel, Restorer, fit_toxicity, restore_word, score_toxicity
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, id string, folded int, copies int"
WORDS = "river stone green light paper table north seven quiet engine window garden silver market winter".split()


def documents(spark, texts, langs=None):
    """Documents with nulls in other columns and columns named like the operators' own."""
    rows = [(i, t, langs[i] if langs else None, None, None, 0, "x", 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed, words):
    """Made-up text."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 200)
    words = base.split()
    edited = " ".join([*words[:100], "changed", *words[101:]])
    return [base, base.upper(), edited, None, "", "...", "one two", "one two", "É b", "é b", prose(2, 5000), base + " " + prose(3, 60), "\n \n", base]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("key", [None, lambda sha: F.substring(sha, 1, 1)])
def test_exact_duplicates(spark, odd_texts, key):
    """With a key of one digit, different texts collide and are told apart by their bytes."""
    found = rows_by_id(exact_duplicates(documents(spark, odd_texts), keep="largest", **({"group_key": key} if key else {})))
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for i, text in enumerate(odd_texts):
        same = [j for j, other in enumerate(odd_texts) if fold(other) == fold(text)]
        assert tuple(found[i])[1:] == (max(same), len(same), i == max(same), hashlib.sha256(fold(text).encode()).hexdigest())


def test_similar_documents(spark, odd_texts):
    found = rows_by_id(similar_documents(documents(spark, odd_texts)))
    words = [re.findall(r"[^\W_]+", (t or "").lower()) for t in odd_texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    close = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    for i, own in enumerate(sets):
        links = [j for j, other in enumerate(sets) if i != j and close(own, other)]
        assert found[i]["n_links"] == len(links)
        assert found[i]["class_id"] == min([i, *links])


def test_large_group_is_compared_in_blocks(spark):
    words = prose(5, 400).split()
    texts = [" ".join([*words[:i], f"odd{i}", *words[i + 1 :]]) for i in range(10, 310)]
    found = similar_documents(documents(spark, texts)).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, len(texts) - 1)}


def test_large_groups_match_brute_force(spark):
    """Copies with one to many changed words: some pairs are near enough to be linked and some aren't."""
    dice, texts = random.Random(8), []
    for group, length in enumerate((150, 260)):
        words = [f"{w}{i}" for i, w in enumerate(prose(group, length).split())]
        for i in range(260):
            changed = set(dice.sample(range(length), dice.choice([1, 1, 1, 2, 5])))
            texts.append(" ".join(f"odd{i}x{k}" if k in changed else w for k, w in enumerate(words)))
    texts += texts[:3]
    found = rows_by_id(similar_documents(documents(spark, texts), recall=0.999999, similarity=0.8))
    words = [t.split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]
    links = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    missed = sum(map(len, links)) - sum(r["n_links"] for r in found.values())
    assert all(found[i]["n_links"] <= len(x) for i, x in enumerate(links)) and missed <= 0.001 * sum(map(len, links))
    assert {found[i]["class_id"] for i in range(260) if links[i]} == {0}


def test_band_choice_and_groups(spark):
    bands, rows = choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "node long, other long")
    assert {tuple(r) for r in connected_groups(chain).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_benchmark_passages(spark):
    item, other = prose(11, 40), prose(12, 30)
    changed = " ".join([*item.split()[:-1], "changed"])
    texts = [f"{prose(1, 50)} {item.upper()}! {prose(2, 50)}", changed, prose(3, 80), None, "", other, f"{item} {item}", "a b"]
    benchmark = spark.createDataFrame([(7, item, 1), (8, other, 1), (9, None, 1), (10, "a b", 1), (7, item, 1)], "item_id int, text string, start int")
    found = benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 7), (1, 7), (5, 8), (6, 7), (7, 10)}
    assert len(found) == 5 and {r["start_word"] for r in found if r["doc_id"] == 0} == {50}


def test_language_of_held_out_texts(spark):
    # Two made-up languages with letters of their own and one shared word.
    make = lambda letters, seed: "ab " + " ".join("".join(random.Random(seed * 99 + i).choices(letters, k=4)) for i in range(60))
    texts = [make("aeioulm", i) for i in range(20)] + [make("aeioukz", i) for i in range(20)]
    filters = fit_language_filters(documents(spark, texts, ["lo"] * 20 + ["ki"] * 20))
    tests = [make("aeioulm", 50), make("aeioukz", 51), None, "", "12 --", "LOUMEL " + make("aeioulm", 52).upper()]
    found = rows_by_id(predict_language(documents(spark, tests), filters))
    assert [found[i]["lang_pred"] for i in range(6)] == ["lo", "ki", "und", "und", "und", "lo"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_piece_ids_equal_the_library(spark, odd_texts, vocabulary):
    model_file = os.path.join(vocabulary, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [*odd_texts, "  two  spaces \t", "日本 😀 ẞ", "aaaaaaa hahaha"]
    found = rows_by_id(decode_pieces(encode_pieces(documents(spark, texts), model_file), model_file))
    for i, text in enumerate(texts):
        assert found[i]["piece_ids"] == model.encode(text or "")
        assert found[i]["decoded"] == (text or "")


def test_best_scored_pieces_match_brute_force():
    pieces = {p: (i, s) for i, (p, s) in enumerate([("a", -2.0), ("b", -2.5), ("ab", -3.0), ("ba", -4.2), ("aba", -4.9), ("bab", -7.6)])}
    encoder = PieceEncoder(pieces, [], 99, merges=False)

    def best(text):
        ways = [[p, *rest] for p in pieces if text.startswith(p) for rest in ([best(text[len(p) :])] if len(text) > len(p) else [[]])]
        return max(ways, key=lambda way: sum(pieces[p][1] for p in way))

    for text in map("".join, itertools.product("ab", repeat=6)):
        ids = np.frombuffer(encoder[text], "<i4").tolist()
        assert sum(s for i, s in pieces.values() for j in ids if i == j) == pytest.approx(sum(pieces[p][1] for p in best(text)))
    assert np.frombuffer(encoder["ac"], "<i4").tolist() == [0, 99]


@pytest.mark.parametrize("end_id", [0, 50256])
def test_token_files_round_trip(spark, odd_texts, vocabulary, scratch_dir, end_id):
    tokenizer_file = os.path.join(vocabulary, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [*odd_texts, "don't  a² \n b", " x"]
    if end_id == 50256:
        end_id = 300  # needs the wider ids
    write_token_files(documents(spark, texts), f"{scratch_dir}/tokens", tokenizer_file, end_id)
    found = {r["id"]: r for r in read_token_files(spark, f"{scratch_dir}/tokens", tokenizer_file, end_id).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def check_removed_passages(found, texts):
    """Compare with a search that remembers all strings of 100 bytes."""
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                removed[start : start + 100] = b"\1" * 100
            seen.add(data[start : start + 100])
        kept = bytes(c for c, gone in zip(data, removed) if not gone)
        spans = len(re.findall(rb"\x01+", bytes(removed)))
        assert tuple(found[i])[1:] == (len(data), sum(removed), spans, kept)


def test_repeated_passages(spark, odd_texts):
    texts = [*odd_texts, prose(9, 30) * 3, "x" * 250, "é" * 120]
    check_removed_passages(rows_by_id(remove_repeated_passages(documents(spark, texts))), texts)


def test_toxicity_of_disguised_words(spark):
    # Made-up labels: "zorg" stands for an insult.
    texts = [prose(i, 40) + (" zorg" if i % 4 == 0 else "") for i in range(200)]
    docs = documents(spark, texts)
    labelled = docs.select("text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(labelled, docs)
    tests = [prose(900, 30) + " zorg", prose(901, 30), prose(902, 30) + " z0rg!", "you z o r g now", None, "", "Z-O-R-G"]
    found = rows_by_id(score_toxicity(documents(spark, tests), model))
    assert [found[i]["predicted"] for i in range(7)] == [1, 0, 1, 1, 0, 0, 1]


def test_long_clean_text_is_not_toxic(spark):
    # Made-up labels: "zorg" stands for an insult. The long text has a million different words.
    texts = [prose(i, 40) + (" zorg" if i % 4 == 0 else "") for i in range(200)]
    docs = documents(spark, texts)
    model = fit_toxicity(docs.select("text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")), docs)
    long_text = " ".join(map("".join, itertools.product("abdefhiklmnoprtu", repeat=5)))
    assert model.score([long_text])[0] < 0.01 and model.score([long_text + " zorg"])[0] > 0.5


def test_restored_spelling():
    counts = {t: 50 for w in ["  idiot ", "  pass "] for t in (w[i : i + 3] for i in range(len(w) - 2))}
    assert [restore_word(w, LetterModel(counts)) for w in ("1d10t", "idiooot", "p@55", "")] == ["idiot", "idiot", "pass", ""]


def test_disguises_anywhere_in_a_word():
    # Insults in spellings made up for the test.
    plain = ["stupid", "trash", "idiot", "shit", "ass", "as", "clown"]
    counts = {t: 50 for w in plain for t in (f"  {w} "[i : i + 3] for i in range(len(w) + 1))}
    restorer = Restorer(LetterModel(counts))
    spellings = {"stuupid": "stupid", "trrash": "trash", "iddiot": "idiot", "shi7": "shit", "a$$": "ass", "a$$!": "ass"}
    spellings |= {"|diot": "idiot", "+rash": "trash", "(lown": "clown", "(1diot)": "idiot", "asssss": "ass", "STUUPID,": "stupid"}
    assert {word: plain for word, plain in spellings.items() if plain not in restorer[word].split()} == {}


def test_runs_of_letters_are_shortened_as_by_the_search():
    model = LetterModel({t: 9 + i for i, t in enumerate(map("".join, itertools.product("ab ", repeat=3))) if i % 4})
    for word in map("".join, itertools.product("ab", repeat=7)):
        assert model.runs.shorten(word) == restore_word(word, model)


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_pseudonyms_keep_the_format(spark):
    # Personal values made up for the test.
    texts = ["card 4111-1111-1111-1111, again 4111111111111111.", "1234567890123456", "on 2020-02-29, not 2021-02-30", "ip 10.0.0.255", "+1 (988) 555-2485", "to bob.7@mail.example", None, "", "plain"]
    found = rows_by_id(pseudonymize(documents(spark, texts), "key"))
    assert [found[i]["n_pseudonyms"] for i in range(9)] == [2, 0, 1, 1, 1, 1, 0, 0, 0]
    for i, text in enumerate(texts):
        shape = lambda t: t and re.sub(r"[a-z]", "a", re.sub(r"\d+" if i == 3 else r"\d", "9", t))
        assert shape(found[i]["text"]) == shape(text)
    assert all(luhn(re.sub(r"\D", "", card)) for card in re.findall(r"\d[\d-]{14,}\d", found[0]["text"]))
    assert found[2]["text"].endswith("not 2021-02-30")
    assert rows_by_id(pseudonymize(documents(spark, texts), "key")) == found


def test_pseudonyms_are_permutations(spark):
    numbers = spark.range(49).select(permute_number(F.col("id"), 7, "key", "test")).collect()
    assert {r[0] for r in numbers} == set(range(49))
    codes = spark.range(1000).select(permute_characters(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "test")).collect()
    assert len({r[0] for r in codes}) == 1000


def test_quality_of_held_out_texts(spark):
    texts = [prose(i, 60) + "." if i % 3 else "### BUY !! " * 20 + str(i) for i in range(300)]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    found = rows_by_id(score_quality(docs, fit_quality(docs, labels)))
    assert all((found[i]["score"] >= 0.5) == (i % 3 > 0) for i in range(150, 300))


def test_quality_of_fluent_nonsense(spark):
    """The same words in both kinds of text, so that only their order tells them apart; copies, nulls and a long text too."""
    source = random.Random(5)
    follows = dict(zip(WORDS, WORDS[1:] + WORDS[:1]))

    def sentence(sensible, words=80):
        found = [source.choice(WORDS)]
        while len(found) < words:
            found.append(follows[found[-1]] if sensible and source.random() < 0.8 else source.choice(WORDS))
        return " ".join(found)

    texts = [sentence(i % 2 == 0) for i in range(600)] + [sentence(True, 50_000), None, "", None]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 300"))
    labels = docs.where("doc_id < 300").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    scored = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scored) == 605 and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored if 300 <= r.doc_id <= 600]
    assert sum(right) > 0.95 * len(right)


def test_every_document_can_teach(spark):
    """The surest row is found wherever it lies, and copies of it count once."""
    rows = [([float(i), 0.0], [float(i % 7)]) for i in range(2000)] + [([5000.0, 0.0], [1.0])] * 50
    described = spark.createDataFrame(rows, VIEWS).repartition(9)
    text = np.zeros(2), np.array([1000.0, 1.0]), np.array([4.0, 0.0, -4.0])
    metadata = np.zeros(1), np.ones(1), np.zeros(2)
    found = surest_rows(described, [text, metadata], taken=20).collect()
    assert {r.teacher for r in found} == {0}
    assert len(found) <= 40 and sum(r.text_view[0] == 5000 for r in found) == 1
    assert all(r.label == (r.text_view[0] >= 1000) for r in found)


def test_empty_tables(spark, vocabulary, scratch_dir):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    tokenizer_file, model_file = (os.path.join(vocabulary, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    write_token_files(docs, f"{scratch_dir}/tokens", tokenizer_file)
    results = [
        exact_duplicates(docs),
        similar_documents(docs),
        benchmark_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
        predict_language(docs, fit_language_filters(docs)),
        encode_pieces(docs, model_file),
        read_token_files(spark, f"{scratch_dir}/tokens", tokenizer_file),
        remove_repeated_passages(docs),
        pseudonymize(docs, "key"),
        score_quality(docs, fit_quality(docs, empty_labels)),
        score_toxicity(docs, fit_toxicity(docs.select("text", F.lit(1).alias("toxic")), docs)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_spaced_out_words():
    # Insults made up for the test, also after another single letter.
    plain = ["a stupid", "an ass", "you are", "such a clown", "as is"]
    counts = {t: 50 for w in plain for t in (f"  {w} "[i : i + 3] for i in range(len(w) + 1))}
    restorer = Restorer(LetterModel(counts))
    for text, word in {"you are a s t u p i d": "stupid", "a s s": "ass", "a c-l-o-w-n": "clown", "s.t.u.p.i.d": "stupid"}.items():
        assert word in restorer.reveal(text)[len(text) :].split()


def test_search_matches_brute_force():
    """Every way to read the characters, with the same costs, against the search."""
    source = random.Random(3)
    model = LetterModel({"".join(t): source.randint(1, 99) for t in itertools.product("abs ", repeat=3)})

    def readings(word, before=""):
        if not word:
            yield "", 0.0
            return
        char, gap = word[0], word[0] == " "
        options = [(" ", 0.0), ("", 0.0)] if gap else [(char, 0.0)] if char.isalpha() else [({"4": "a", "$": "s"}[char], 1.0)]
        options += [("", 1.5)] if char == before and not gap else []
        for rest, cost in readings(word[1:], char):
            yield from ((letter + rest, cost + own) for letter, own in options)

    def score(text):
        padded = f"  {text} "
        return sum(model.log_probabilities[padded[i : i + 3]] for i in range(len(padded) - 2))

    for _ in range(200):
        word = "".join(source.choices("ab4$ ", k=source.randint(1, 8)))
        best = max(score(text) - cost for text, cost in readings(word))
        cost_of = {}
        for text, cost in readings(word):
            cost_of[text] = min(cost, cost_of.get(text, cost))
        found = restore_word(word, model, gaps=" ")
        assert score(found) - cost_of[found] == pytest.approx(best)


def test_very_long_words(vocabulary):
    model = LetterModel({t: 5 for t in map("".join, itertools.product("abc ", repeat=3))})
    assert len(restore_word("ab4c" * 50_000, model)) == 200_000
    codec = PieceCodec(os.path.join(vocabulary, "piece_bpe_32k.model"))
    assert codec.decode(np.frombuffer(codec.encode("abcdefghij" * 100_000), "<i4")) == "abcdefghij" * 100_000


def test_remembered_values_are_bounded():
    asked = []
    known = Remembered(lambda key: asked.append(key) or key.encode(), limit=2_000)
    for key in ["often", *(f"{i}" for i in range(100))]:
        assert known[key] == key.encode() and known["often"] == b"often"
    assert asked.count("often") == 1 and len(known) + len(known.older) < 12
    assert known["x" * 5_000] == b"x" * 5_000 and "x" * 5_000 not in known


def test_pseudonyms_link_equal_numbers_in_any_notation(spark):
    # Personal values made up for the test.
    cards = ["4111-1111-1111-1111", "4111 1111 1111 1111", "4111111111111111", "41111111-1111 1111"]
    phones = ["(988) 555-2485", "988-555-2485", "988.555.2485", "+1 988 555 2485", "+44 (988) 555-2485"]
    found = rows_by_id(pseudonymize(documents(spark, [f"see {v}." for v in [*cards, *phones]]), "key"))
    digits = [re.sub(r"\D", "", found[i]["text"]) for i in range(9)]
    assert len(set(digits[:4])) == 1 and luhn(digits[0]) and digits[0] != "4111111111111111"
    assert len({d[-10:] for d in digits[4:]}) == 1 and digits[4] != "9885552485"
    assert [d[:-10] for d in digits[4:]] == ["", "", "", "1", "44"]
    assert [re.sub(r"\d", "9", found[i]["text"]) for i in range(9)] == [re.sub(r"\d", "9", f"see {v}.") for v in [*cards, *phones]]


def changed_passages(source, items, n):
    """Made-up documents that hold an item, often with words changed, left out or added."""
    texts = []
    for _ in range(n):
        words = list(source.choice(items).split())
        for _ in range(source.choice([0, 1, 1, 2, 3])):
            at = source.choice([0, 1, len(words) - 2, len(words) - 1, source.randrange(len(words))])
            words[at : at + source.randint(0, 1)] = source.choices(WORDS, k=source.randint(0, 1))
        texts.append(" ".join([prose(source.random(), source.randint(0, 9)), *words, prose(source.random(), source.randint(0, 9))]))
    return texts


def test_benchmark_passages_match_brute_force(spark):
    source = random.Random(12)
    items = [prose(i + 50, length) for i, length in enumerate([5, 6, 9, 14, 20, 20, 33, 60, 90])]
    texts = [*changed_passages(source, items, 150), "Two words!", "two words more", None, "", items[5] * 2, prose(77, 4000) + " " + items[6]]
    items += ["two words", "", None, items[0]]
    expected = {}
    shingles = lambda words: Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    of_item = [re.findall(r"[^\W_]+", (item or "").lower()) for item in items]
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for k, item in enumerate(of_item):
            if 0 < len(item) < 5 and words == item:
                expected[i, k] = 1.0
            if len(item) < 5:
                continue
            own = shingles(item)
            # Windows line up with the item at a shingle at least, and may reach over an end of the text.
            places = {shingle: at for at, shingle in enumerate(zip(*(item[n:] for n in range(5))))}
            starts = {at - places[s] for at, s in enumerate(zip(*(words[n:] for n in range(5)))) if s in places}
            for start in starts:
                window = shingles(words[max(start, 0) : start + len(item)])
                similarity = (own & window).total() / (own | window).total()
                if similarity >= max(0.8, expected.get((i, k), 0)):
                    expected[i, k] = similarity
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert found == pytest.approx(expected) and len(expected) > 50


def test_passage_that_repeats_in_every_document(spark):
    """Only the earliest of its equal pieces is sent to be compared."""
    passage = prose(3, 120)
    texts = [f"{prose(100 + i, 30)} {passage} {prose(500 + i, 30)}" for i in range(60)]
    check_removed_passages(rows_by_id(remove_repeated_passages(documents(spark, texts))), texts)

    anchors = [np.unique(repeated_passages.anchored_runs([t.encode()])[3].view(np.int64)) for t in texts]
    rows = pa.record_batch([pa.array(range(60)), pa.array(texts), pa.array(anchors)], ["id", "text", "anchors"])
    pieces = pa.Table.from_batches(repeated_passages._pieces(iter([rows]))).to_pandas()
    repeated = pieces[pieces["piece"].isna()]
    assert len(repeated) >= 59 * 5 and (repeated["anchor"] == repeated["id"]).all() and repeated["id"].min() == 1
