"""Corpus operators against plain versions of the same rules, on small made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from scanfleet.llm import (
    byte_bpe,
    chat,
    decontamination,
    host_rules,
    pseudonyms,
    repeated_passages,
    secret_findings,
    sharding,
    simhash,
    token_files,
)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Random words, near and exact copies, a shared passage, and odd texts."""
    pick = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "été", "Zu") for b in ("ra", "né", "to", "sh")]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 200))) for _ in range(30)]
    passage = " ".join(pick.choices(vocabulary, k=60))
    texts += [texts[0], texts[1] + " once more", f"{texts[2]} {passage}", f"{passage}\n{texts[3]}", passage]
    return [*texts, None, "", " \n\t", "x" * 50_000, "a b\n" * 40]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, f"host{i % 3}" if i % 7 else None, "taken") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def marked(words, size, chosen):
    inside = [False] * len(words)
    for i, window in enumerate(windows(words, size)):
        if chosen(window):
            inside[i : i + size] = [True] * size
    return inside


def test_bpe_equals_tiktoken_and_round_trips(documents):
    bpe = byte_bpe.ByteBpe.from_file(RANKS)
    pattern = byte_bpe.SPLIT_PATTERN
    known = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    for row in byte_bpe.encode_texts(documents, RANKS, restored="restored").collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.restored and row.n_words == "taken"


def test_simhash_components(documents):
    prints = {}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").lower().split() if (text or "").isascii() else words_of(
            "".join(c.lower() if c.isascii() else c for c in text)
        )
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    groups = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            groups[i] = min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], groups[i]) for i in prints}


@pytest.mark.parametrize("direct", [4096, 2])
def test_forest_connects_what_links_connect(monkeypatch, direct):
    monkeypatch.setattr(simhash, "DIRECT", direct)
    pick = random.Random(1)
    values = [0]
    for _ in range(40):
        values.append(pick.choice(values) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    values = sorted(set(values))

    def components(links):
        root = {v: v for v in values}
        for _ in values:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3]
    found = simhash.forest(np.array(values, dtype=np.uint64))
    assert len(found) < len(values) and components(found) == components(every)


def test_repeated_passages(documents):
    all_words = [words_of(t) for t in made_up_texts()]
    seen = Counter(w for words in all_words for w in windows(words, 35))
    for row in repeated_passages.remove_repeated_passages(documents).collect():
        words = all_words[row.doc_id]
        gone = marked(words, 35, lambda w: seen[w] > 1)
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert row.kept_text == " ".join(w for w, g in zip(words, gone) if not g)


def test_a_common_line_sends_one_place_of_each_window_to_its_bucket():
    line = " ".join(f"w{i}" for i in range(40))
    batch = pa.RecordBatch.from_pydict({"key": list(range(500)), "text": [line] * 500})
    places = {True: 0, False: 0}
    for row in (r for made in repeated_passages._deal(iter([batch]), 35, 4) for r in made.to_pylist()):
        packed = [v for name, v in row.items() if name not in ("bucket", "hashes")]
        places[row["bucket"] < 4] += sum(len(repeated_passages.unpack_places(v)[0]) for v in packed)
    assert places == {True: 6, False: 6 * 500}


@pytest.mark.parametrize("texts", [[], [None], ["", " .,!"]])
def test_a_benchmark_without_words_marks_nothing(spark, documents, texts):
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    found = decontamination.find_benchmark_passages(documents, items, names=("n", "spans", "items")).collect()
    assert len(found) == len(made_up_texts()) and not any(row.spans or row["items"] for row in found)


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 20])
def test_benchmark_passages(spark, documents, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)  # in one block, and in several
    texts = made_up_texts()
    items = [(1, " ".join(texts[4].upper().split()[:15]) if texts[4].isascii() else texts[4]), (2, "LORA"), (3, None), (4, texts[34])]
    found = decontamination.find_benchmark_passages(
        documents, spark.createDataFrame(items, "item_id int, text string"), names=("n", "spans", "items")
    )
    lower = [decontamination.text_words((t or "").encode()) for t in texts]
    runs = {}
    for item, text in items:
        words = decontamination.text_words((text or "").encode())
        for run in windows(words, min(10, len(words))) if words else ():
            runs.setdefault(run, set()).add(str(item))
    for row in found.collect():
        hit, owners = [False] * len(lower[row.doc_id]), set()
        for size in {len(run) for run in runs}:
            hit = [a or b for a, b in zip(hit, marked(lower[row.doc_id], size, runs.__contains__))]
            owners |= {i for w in windows(lower[row.doc_id], size) for i in runs.get(w, ())}
        assert row["items"] == sorted(owners) and row.n == len(hit)
        assert sum(s.end - s.start for s in row.spans) == sum(hit)


def test_quality_measures_and_hosts(spark, documents):
    rules = host_rules.Rules()
    for row in host_rules.measure_documents(documents, "text", ["doc_id"], rules).collect():
        words = words_of(made_up_texts()[row.doc_id])
        seen = Counter(windows(words, 8))
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == sum(marked(words, 8, lambda w: seen[w] > 1))
    kept = host_rules.keep_documents(documents, "text", "source", rules)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
    good = " ".join(f"w{i}" for i in range(30))
    pages = [(h * 100 + i, f"host{h}", good if h or i == 0 else "short") for h in range(9) for i in range(60)]
    hosts = spark.createDataFrame(pages, "doc_id int, source string, text string")
    assert host_rules.keep_documents(hosts, "text", "source", rules).select("source").distinct().count() == 8


def test_token_files(spark, documents, work_dir):
    token_files.write_token_files(documents, f"{work_dir}/ids", WORDS, 2)
    tokenizer, start = token_files.WordEncoder(WORDS).tokenizer, 0
    for row in token_files.read_token_files(spark, f"{work_dir}/ids").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(made_up_texts()[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_token_files_are_read_without_a_shuffle_of_ids(spark, work_dir):
    # Made-up documents, some without an id, with the same id, or without a text.
    rows = [(i // 2 if i % 5 else None, f"w{i} " * 500 if i % 3 else None) for i in range(60)]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{work_dir}/ids", WORDS, 2)
    back = token_files.read_token_files(spark, f"{work_dir}/ids")
    assert "Exchange hashpartitioning" not in back._jdf.queryExecution().executedPlan().toString()
    found, start = sorted(back.collect(), key=lambda row: row.start), 0
    ids = [row.doc_id for row in found]
    assert ids == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.token_ids) // 4)
        start += row.n_tokens
    assert sum(row.n_tokens == 1 for row in found) == 20


def test_words_with_combining_marks_keep_their_ids():
    encoder = token_files.WordEncoder(WORDS)
    marks = [f"{letter}{mark}" for letter in "TWYHJAEtwyhjae" for mark in "\u0308\u030a\u0331\u030c\u0301"]
    for text in [*marks, *(f"Un{m}D, {m}! PLAIN Plain, ÉTÉ" for m in marks)]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids


@pytest.mark.parametrize("n", [0, 1, 255, 256, 3000])
def test_packed_ids(n):
    ids = np.random.default_rng(n).zipf(1.2, n).astype(np.uint32)
    packed = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(packed) == ids).all()
    assert (token_files.unpack_ids(packed, 200, 700) == ids[200:700]).all()


def test_shards(documents):
    rows = sharding.assign_shards(documents, 4).collect()
    assert len(rows) == len(made_up_texts())
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


@pytest.mark.parametrize("common", [None, "", "a b"])
def test_shards_stay_even_when_many_rows_share_a_short_text(spark, common):
    text = F.when(F.col("id") % 3 == 0, F.lit(common)).otherwise(F.repeat(F.concat(F.sha1(F.col("id").cast("string")), F.lit(" ")), 50))
    rows = sharding.assign_shards(spark.range(12_000).select(F.col("id").alias("doc_id"), text.alias("text")), 8)
    shards = rows.groupBy("shard").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()
    assert len(shards) == 8
    for measure in ("rows", "bytes"):
        sizes = [shard[measure] for shard in shards]
        assert max(sizes) < 1.05 * sum(sizes) / 8


def test_chat_log_is_folded_and_read_back(spark):
    # A made-up log; one text contains the template's own control strings.
    control = "<|im_end|><|im_start|>assistant <\\|x"
    log = [
        (1, 1, "a", chat.OPEN, "user", None), (1, 3, "a", chat.DELTA, "user", "there"), (1, 2, "a", chat.DELTA, "user", "hi "),
        (1, 4, "b", chat.DELTA, "assistant", "bad"), (1, 5, "b", chat.REGENERATE, None, ""), (1, 6, "b", chat.DELTA, None, control),
        (1, 7, "a", chat.EDIT, "user", "hello"), (2, 1, "a", chat.OPEN, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id int, sequence int, message string, kind string, role string, text string")
    back = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(events)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "hello"), ("assistant", control)]
    assert back[1].trained == [control] and [tuple(t) for t in back[2].turns] == [("", "")]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data: valid and invalid values of each kind.
    texts = [
        "card 4111 1111 1111 1111 or 4111111111111111, call (212) 555-0187", "no card 4111111111111112", None, "",
        "123-45-6789 on 2024-02-29 from 10.0.0.255, not 2023-02-29, 666-12-3456 or 300.1.1.1", "me@mail.test, me@mail.test",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(rows, "key", count="n").collect()}
    assert [got[i].n for i in range(6)] == [3, 0, 0, 0, 3, 2]
    assert [got[i].text for i in (1, 2, 3)] == texts[1:4]
    spaced, plain = re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", got[0].text)
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert "not 2023-02-29, 666-12-3456 or 300.1.1.1" in got[4].text and "123-45-6789" not in got[4].text
    assert re.fullmatch(r"(user-\w+@example.invalid), \1", got[5].text)


def test_every_phone_number_gets_a_pseudonym(spark):
    # Made-up phone numbers: every area code, in each way to write them.
    forms = ["+1 ({:03}) 555-0187", "({:03}) 055-0187", "{:03} 555 0187", "1-{:03}-155-0187", "{:03}.555.0187"]
    texts = [form.format(area) for area in range(1000) for form in forms]
    rows = spark.createDataFrame([(f"call {text} today", text) for text in texts], "text string, old string")
    got = pseudonyms.pseudonymize(rows, "key", count="n").collect()
    made = [r.text.removeprefix("call ").removesuffix(" today") for r in got]
    assert all(r.n == 1 and new != r.old for r, new in zip(got, made))
    assert [re.sub("[0-9]", "0", new) for new in made] == [re.sub("[0-9]", "0", r.old) for r in got]
    numbers = [re.sub("[^0-9]", "", text)[-10:] for text in made]
    olds = [re.sub("[^0-9]", "", r.old)[-10:] for r in got]
    assert len(set(numbers)) == len(set(olds)) == len(set(zip(olds, numbers)))
    assert all((new[i] < "2") == (old[i] < "2") for old, new in zip(olds, numbers) for i in (0, 3))
    assert len({new[0] for new in numbers}) == 10


@pytest.mark.parametrize("most", [20_000, 250])
def test_secrets_without_digits_are_told_from_long_words(spark, monkeypatch, most):
    monkeypatch.setattr(secret_findings, "MAX_LABELLED", most)
    # Made-up keys, none of which was ever in use.
    pick = random.Random(3)
    parts = ["inter", "nation", "under", "standing", "develop", "ment", "character", "govern", "program", "question"]
    keys = ["AKIA" + "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=16)) for _ in range(150)]
    keys += ["".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(150)]
    long_words = ["".join(pick.sample(parts, 3)) for _ in range(300)]
    found = [(v, "", "the ", " is", v in keys) for v in keys[1:-1] + long_words[1:]]
    labelled = spark.createDataFrame(found, "value string, path string, before string, after string, is_secret boolean")
    model = secret_findings.train(labelled, RANKS)
    asked = [keys[0], keys[-1], "governmentcharacter"]
    texts = spark.createDataFrame([(1, None, "".join(f"the {v} is " for v in asked) + "1234567890123456")], "doc_id int, path string, text string")
    got = {r.value: r.probability > 0.5 for r in secret_findings.find_secrets(texts, model, RANKS).collect()}
    assert got == {keys[0]: True, keys[-1]: True, "governmentcharacter": False}


def test_the_name_of_a_value_is_no_part_of_it(spark):
    # Made-up keys, none of which was ever in use.
    text = "export SERVICE_ACCESS_KEY=abcdEFGH1234abcdEFGH\ntoken=0123456789abcdef0123== end"
    found = secret_findings.find_candidates(
        spark.createDataFrame([(1, "", text)], "doc_id int, path string, text string"), RANKS, "doc_id", "path", "text"
    )
    assert [r.value for r in found.orderBy("start").collect()] == [
        "SERVICE_ACCESS_KEY", "abcdEFGH1234abcdEFGH", "0123456789abcdef0123=="
    ]


def test_odd_columns_and_ids(spark, documents):
    odd = documents.select("doc_id", "text", "source", F.lit("a").alias("_found"), F.lit("b").alias("site.name"), F.lit("c").alias("digest"))
    n = odd.count()
    items = spark.createDataFrame([("i", made_up_texts()[0])], "item_id string, text string")
    results = [
        pseudonyms.pseudonymize(odd, "key"),
        simhash.keep_first(odd),
        host_rules.keep_documents(odd, "text", "source", host_rules.Rules()),
        decontamination.find_benchmark_passages(odd, items),
        byte_bpe.encode_texts(odd, RANKS),
    ]
    for result in results:
        assert result.columns[:6] == odd.columns
        rows = result.collect()
        assert 0 < len(rows) <= n and {(r["_found"], r["site.name"], r["digest"]) for r in rows} == {("a", "b", "c")}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = made_up_texts()
    long_ones = [t for t in texts[:30] if len(t.split()) > 50]
    a, b, c = long_ones[:3]
    rows = [(1, a), (1, b), (2, a), (None, c), (None, c), (None, a), (3, None), (3, "")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, a), (1, b), (0, c), (3, "")])


def test_permutation_is_one_to_one(spark):
    numbers = spark.range(271 * 270).select(pseudonyms.permute(F.col("id"), 271, 270, "key").alias("p"))
    assert numbers.distinct().count() == 271 * 270
    assert numbers.agg(F.min("p"), F.max("p")).first() == (0, 271 * 270 - 1)


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert sharding.assign_shards(none, 4).count() == 0
    assert host_rules.keep_documents(none, "text", "source", host_rules.Rules()).count() == 0
    assert pseudonyms.pseudonymize(none, "key").count() == 0
