"""Chat formatting, packing, sharding, language ID, decontamination, licences and secrets."""

import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm import chat, language, licenses, packing, secrets, sharding
from demandlens.llm.decontamination import edits, find_leaks, item_keys, leaks_in
from demandlens.llm.tokens import WordTokenizer
from demandlens.llm.words import hash_words

# Made-up turns full of control strings.
PIECES = st.sampled_from(["<|turn|>", "<|text|>", "<|end|>", "<", "\\", "|", "é", "😀", " ", "\n", "ok", "<|endoftext|>"])
TEXTS = st.lists(PIECES, max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", ""]), TEXTS), max_size=5))
@settings(max_examples=150, deadline=None)
def test_conversations_and_their_loss_read_back(turns):
    tokenizer = _chat_tokenizer()
    formatted, spans = chat.render(turns)
    assert chat.read_turns(formatted) == turns
    starts, ends = np.array(tokenizer.encode(formatted, add_special_tokens=False).offsets).reshape(-1, 2).T
    mask = chat.loss_mask(starts, ends, spans)
    assert chat.read_loss(formatted, starts, ends, mask) == "".join(t for r, t in turns if r == "assistant")


def _chat_tokenizer(kept=[]):
    if not kept:
        kept.append(chat.load_tokenizer())
    return kept[0]


def test_conversations_with_nulls_and_ties(spark):
    rows = [(1, 1, "assistant", None), (1, 0, None, "hi"), (1, 1, "assistant", "b"), (None, None, "user", "x")]
    made = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(made).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 1 and got[None].n_turns == 1


def test_every_token_is_packed_once(spark, tokenizer_dir):
    texts = [None, "", "One two", "one " * 300, "Crème brûlée, it's <|endoftext|> 42!!"] * 3
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    pieces = packing.pack_documents(docs, tokenizer_dir, window=1024).toPandas()
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(f"{tokenizer_dir}/{packing.TOKENIZER_FILE}")
    for doc_id, of in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(of.ids), dtype="<u4").tolist()
        assert ids == whole.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
    assert set(pieces.doc_id) == set(range(len(texts)))
    pieces = pieces.sort_values(["sequence_id", "offset"])
    by = pieces.groupby("sequence_id").length
    assert (pieces.offset == by.cumsum() - pieces.length).all()
    assert (by.sum().iloc[1:] == 1024).all()
    assert packing.pack_documents(docs.limit(0), tokenizer_dir).count() == 0


def test_many_small_sources_are_mixed(spark, tokenizer_dir):
    rows = [(i, "one " * 500, f"s{i % 100}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, tokenizer_dir).toPandas()
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum()
    shares = pieces[pieces.sequence_id > 0].groupby(["sequence_id", "source"]).length.sum() / packing.WINDOW
    assert shares.max() < 0.06


@pytest.mark.parametrize("sources", [1, 31, 32, 33, 100, 1100])
def test_every_place_of_a_mixture_is_taken_once(sources):
    totals = sorted((i * 37 % 301 + 1 for i in range(sources)), reverse=True)
    mixture = packing.Mixture(totals, 1024)
    taken = [(sequence, offset + i) for source, n in enumerate(totals)
             for sequence, offset, a, b in mixture.cut(source, 0, n) for i in range(b - a)]
    assert len(set(taken)) == len(taken) == sum(totals)
    assert max(taken)[0] == -(-sum(totals) // 1024) - 1 and max(offset for _, offset in taken) < 1024


@given(st.lists(st.integers(0, 30_000), min_size=1, max_size=32).filter(any))
def test_allowances_only_grow_and_use_up_every_queue(totals):
    allowance = packing.Allowance(totals, packing.WINDOW)
    given = np.array([allowance.given(w) for w in range(allowance.windows + 1)])
    assert (np.diff(given, axis=0) >= 0).all()
    assert given[0].sum() == 0 and given[-1].tolist() == totals


def test_words_encode_as_the_whole_text(tokenizer_dir):
    path = f"{tokenizer_dir}/{packing.TOKENIZER_FILE}"
    ours = WordTokenizer(path)
    for text in ["", "  a\n\nb\tc  ", "It's ÉCOLÉ ΣΑΣ don't... 3.14"]:
        assert np.frombuffer(ours.encode(text), dtype=ours.dtype).tolist() == ours._tokenizer.encode(
            text, add_special_tokens=False).ids


def test_odd_words_encode_as_by_the_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer
    path = f"{tokenizer_dir}/{packing.TOKENIZER_FILE}"
    ours, plain = WordTokenizer(path), Tokenizer.from_file(path)
    # Made-up words: marks beside letters, apostrophes, letters that change in lower case, control strings.
    for text in ("It's WE'RE 'll're, x's.", "Éa.́ İx ıŸ ɏ× ÷a", "ΑΣ Σ. 가각 क़a", "a<|endoftext|>. b <|endoftext|>",
                 "end.%%% $5.00 (A) [b]{c}~ _x_", "\t tab\u00a0x\x0b", ""):
        ids = np.frombuffer(ours.encode(text), dtype=ours.dtype).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_shards_are_even_and_a_new_shard_moves_few_slots(spark):
    rows = [(i, "x" * (i * 37 % 500)) for i in range(3000)] + [(None, None), (7, "again")]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and sizes.max() - sizes.min() < 600
    assert all(sorted(x) == list(range(len(x))) for _, x in got.groupby("shard").position)
    weights = {slot: 100 + slot % 7 for slot in range(sharding.SLOTS)}
    before = sharding.rebalance({s: s % 8 for s in weights}, weights, 8)
    after = sharding.rebalance(before, weights, 9)
    assert set(after.values()) == set(range(9))
    assert sum(before[s] != after[s] for s in weights) < sharding.SLOTS * 0.15


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held = found[found.held_out]
    assert len(held) > 100 and (held.lang == held.lang_pred).mean() > 0.97


def test_texts_without_letters_have_no_language(spark):
    learned = language.learn_languages(spark.createDataFrame(
        [("der Hund und die Katze", "de"), ("the dog and the cat", "en"), (None, "en"), ("x", None)] * 5,
        "text string, lang string"))
    assert [learned.predict(t)[0] for t in (None, "", "12 %$", "the cat", "und die")] == ["und"] * 3 + ["en", "de"]


def test_more_languages_than_a_mask_has_bits(spark):
    """Made-up languages, each with words of its own."""
    draw = np.random.default_rng(6)
    words = {f"l{i:03}": ["".join(draw.choice(list("abcdefghijklmnop"), 7)) for _ in range(6)] for i in range(130)}
    rows = [(" ".join(of), lang) for lang, of in words.items() for _ in range(3)]
    learned = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert len(learned.cells) == 3
    assert [learned.predict(" ".join(reversed(of)))[0] for of in words.values()] == list(words)
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x")], "doc_id long, text string, lang_pred string")
    assert {tuple(r) for r in language.predict_languages(docs, learned).collect()} == {
        (1, None, "und", 0.0), (2, "", "und", 0.0)}
    assert language.predict_languages(docs.limit(0), learned).count() == 0
    assert language.learn_languages(docs.limit(0).withColumnRenamed("lang_pred", "lang")).predict("any text") == ("und", 0.0)


def test_edits_equal_a_plain_table():
    item, text = np.array([1, 2, 3, 4]), np.array([9, 1, 3, 5, 4, 9])
    assert edits(item, text) == 2 and edits(item, np.array([0, 1, 2, 3, 4])) == 0
    assert edits(item, np.array([], dtype=int)) == 4


def test_edited_benchmark_items_are_found(spark):
    words = np.random.default_rng(1).permutation([f"w{i}" for i in range(400)]).tolist()
    item, other = words[:30], words[100:200]
    near = item[:10] + ["new"] + item[11:20] + item[21:]
    rows = [(1, " ".join(other + item)), (2, " ".join(near + other)), (3, " ".join(other)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 7, 0), (2, 7, 2)}


@pytest.mark.parametrize("words", [6, 10, 15, 30, 60, 100, 200])
def test_items_with_a_fifth_of_their_words_edited_are_found(words):
    draw = np.random.default_rng(words)
    some = lambda n: [f"w{x}" for x in draw.integers(0, 3000, n)]
    items, texts = [], []
    for _ in range(100):
        item = some(words)
        edited = list(item)
        for _ in range(words // 5):
            at = int(draw.integers(len(edited)))
            edited[at:at + int(draw.integers(2))] = some(int(draw.integers(2)))
        items.append(" ".join(item).encode())
        texts.append(" ".join(some(int(draw.integers(80))) + edited + some(60)).encode())
    hashed = [hash_words([item])[0] for item in items]
    near = {(i, i) for i in range(100) if edits(hashed[i], hash_words([texts[i]])[0]) <= words // 5}
    found = {(text, item) for text, item, _ in leaks_in(texts, hashed, item_keys(hashed))}
    assert len(near) == 100 and len(near & found) >= 95


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions.
    items = ["Why?", "red fox", "is it the moon", "what year is it now", "月は地球の周りを何日で回りますか", "ดวงจันทร์", ""]
    texts = [f"well {item.upper() if i < 4 else item} indeed" for i, item in enumerate(items)]
    texts += ["red", "fox", "a redfox", "what year is", "月は地球の周りを何時間で回りますか", "月は明るい"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(i, i, 0) for i in range(6)} | {(11, 4, 2)}
    assert {r.item_id for r in find_leaks(docs, benchmark, least_words=6).collect()} == {4, 5}


def test_leaks_in_few_of_many_documents(spark):
    item = "which of these seven planets has the most moons in the sky"
    rows = [(i, item if i == 700 else f"plain words of number {i}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    assert [tuple(r) for r in find_leaks(docs, benchmark).collect()] == [(700, "a", 0)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_licences_in_other_words(spark):
    rows = [(1, "text\n  LICENCED under the MIT Licence!\nmore"), (2, "Copyright 2020 Somebody\n" + dict(
        licenses.known_texts())["ISC"].upper()), (3, "MIT is a school"), (4, None), (5, "")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.scope) for r in got} == {(1, "MIT", "line"), (2, "ISC", "document")}


def test_whole_licences_however_they_are_wrapped(spark):
    texts = licenses.whole_texts()
    mit, apache = dict(texts)["MIT"], dict(texts)["Apache-2.0"]
    spaced = textwrap.fill(mit, 70).replace("The above", "\n\nThe above").replace("THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    rows = [(1, f"Copyright (c) 2020 Somebody\n\n{textwrap.fill(mit, width)}") for width in range(60, 90)]
    rows += [(2, f"Copyright 2020 Somebody\n\n{spaced}\n\nimport os\n" + "x = 1\n" * 9), (3, apache),
             (4, textwrap.fill(apache.split("END OF TERMS")[0], 66)), (5, dict(texts)["GPL-3.0-only"])]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.scope, r.places) for r in got if r.scope in ("document", "passage")} == {
        (1, "MIT", "document", 30), (2, "MIT", "passage", 1), (3, "Apache-2.0", "document", 1),
        (4, "Apache-2.0", "document", 1), (5, "GPL-3.0-only", "document", 1)}


@pytest.mark.parametrize("text, values", [
    (None, []), ("", []), ("short words only", []),
    ('key = "0123456789abcdef0123"', ["0123456789abcdef0123"]),  # made up
])
def test_secret_candidates(spark, text, values):
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, path string")
    assert [r.value for r in secrets.candidates(docs).collect()] == values
