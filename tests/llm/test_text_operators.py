"""Text operators against brute force, on small documents made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmart.llm import class_ngrams, language_id, mixing, near_duplicates, neighbours, pieces, quality, sharding, token_files, tool_calls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, shard string, times string"
SYLLABLES = {"aa": ["ba", "lo", "mi", "tan"], "bb": ["xu", "rek", "vy", "zog"]}


def made_up_text(random_, lang, words):
    return " ".join("".join(random_.choices(SYLLABLES[lang], k=random_.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    found = []
    for i in range(120):
        lang = "aa" if i % 3 else "bb"
        found.append((i, made_up_text(r, lang, r.randint(60, 160)), lang, f"s{i % 4}" if i % 7 else None))
    for i in range(12):  # copies with a few words changed, and exact ones
        words = found[i][1].split()
        words[r.randrange(len(words))] = "changed"
        found += [(200 + i, " ".join(words), found[i][2], "s0"), (300 + i, found[i][1].upper(), found[i][2], "s1")]
    found += [(400, None, "aa", "s1"), (401, "", None, None), (402, " \n\t ", "aa", "s2"), (403, "two words", "aa", "s0"),
              (404, "!!! 123 ...", "bb", "s0"), (None, "no number here", None, "s3"), (5, found[5][1], found[5][2], found[5][3]),
              (405, made_up_text(r, "aa", 30_000), "aa", "s2")]
    return [(*row, "clashing", "clashing", "clashing") for row in found]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def jump(key, shards):
    """The published algorithm."""
    key, b, j = (key or 0) % 2**64, -1, 0
    while j < shards:
        b, key = j, (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_shards(documents, nothing, rows):
    found = sharding.shard_documents(documents, 7).collect()
    assert sorted((r.doc_id or 0, r.shard, r.grown_shard) for r in found) == sorted((d or 0, jump(d, 7), jump(d, 8)) for d, *_ in rows)
    for shard in range(7):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(nothing, 7).count() == 0


def test_negative_and_large_keys(spark):
    keys = [-1, -(2**63), 2**63 - 1, 0, 1, 10**15]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump_shard(F.col("k"), 100).alias("s")).collect()
    assert {r.k: r.s for r in found} == {k: jump(k, 100) for k in keys}


def test_mix_meets_its_targets(documents, nothing):
    plan = mixing.plan_mix(documents).collect()
    sources = {r.source: (r.source_size, r.target) for r in plan}
    total = sum(size for size, _ in sources.values())
    assert sum(target for _, target in sources.values()) == pytest.approx(total)
    for source, (size, target) in sources.items():
        own = [r for r in plan if r.source == source]
        assert target <= 3 * size + 1e-6
        assert abs(sum(len(r.times) * r.size for r in own) - target) <= max(r.size for r in own) / 2 + 1
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(documents.repartition(5)).collect()))
    assert mixing.mix_documents(documents).columns == documents.columns
    assert mixing.plan_mix(nothing).count() == 0


def test_token_files_round_trip(documents, nothing, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(documents, path, 1)
    tokenizer, found = Tokenizer.from_file(path), token_files.read_token_files(files).orderBy("start").collect()
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0])]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    for file in files.collect():
        system, _ = token_files.open_folder(file.folder)
        assert len(token_files.TokenFileReader(system.open_input_file(file.path)).find(-7)) == 0
    assert token_files.read_token_files(token_files.write_token_files(nothing, path, 1)).count() == 0


def shingles(text, size):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(documents, nothing, rows):
    sets = [shingles(text, 4) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= 80 * len(one | sets[j]) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    found = near_duplicates.group_near_duplicates(documents, shingle_words=4)
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(key, found.select("doc_id", "n_shingles", "component_id").collect())) == sorted(
        key((row[0], len(s), first[g])) for row, s, g in zip(rows, sets, group))
    kept = near_duplicates.keep_one_of_each(documents, shingle_words=4)
    assert kept.columns == documents.columns and kept.count() == len({first[g] for g in group} )
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    r = random.Random(6)
    texts = [made_up_text(r, "aa", 80) for _ in range(6)]
    rows = [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]] + [(None, texts[0]), (8, texts[5]), (None, ""), (None, None), (None, "")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.text or "") for x in kept) == sorted((d or 0, t or "") for d, t in rows[:6] + rows[8:])


def test_quality_measures(documents, nothing, rows):
    found = {r.doc_id: r for r in quality.judge_documents(documents).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality.judge_documents(nothing).count() == 0


def test_perplexity_rejects_noise(spark, documents):
    noise = "".join(random.Random(1).choices("#$%&|<>~^ qjwkz", k=900))
    mixed = documents.union(spark.createDataFrame([(900, noise, "aa", "s0", "", "", "")], SCHEMA))
    verdicts = {r.doc_id: r.kept for r in quality.judge_documents(mixed).collect()}
    assert not verdicts[900] and sum(verdicts[i] for i in range(120)) >= 118


def test_copies_do_not_narrow_the_perplexity_band(spark):
    r = random.Random(3)
    texts = [made_up_text(r, "aa", 120) for _ in range(40)]
    words = made_up_text(r, "aa", 120).replace("tan", "mi").split()  # unlike the others, but still clean
    for near in (False, True):
        copies = [" ".join([*words[:i % 120], f"lo{'mi' * (i % 7)}", *words[i % 120 + 1:]] if near else words) for i in range(160)]
        rows = [(i, text, "aa") for i, text in enumerate(texts + copies)]
        kept = {x.doc_id for x in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
        assert len(kept & set(range(40))) >= 38


def test_languages(documents, nothing):
    profiles = language_id.learn_profiles(documents.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in language_id.identify_languages(documents, profiles).collect()}
    assert all(found[i].lang_pred == found[i].lang for i in range(1, 120, 2))
    assert {found[i].lang_pred for i in (400, 401, 402, 404)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = language_id.learn_profiles(nothing)
    assert {r.lang_pred for r in language_id.identify_languages(documents, empty).collect()} == {"und"}


def test_class_model_counts(documents, nothing, rows):
    held_out = F.coalesce(F.col("doc_id"), F.lit(0)) % 5 == 0
    found = class_ngrams.score_texts(documents.withColumn("held_out", held_out)).collect()
    counts = Counter(w for d, text, *_ in rows if (d or 0) % 5 for w in [*WORD.findall((text or "").lower()), None])
    assert len(found) == len(rows) and {r.train_tokens for r in found} == {sum(counts.values())}
    by_id = {r.doc_id: r for r in found}
    for doc_id, text, *_ in rows:
        tokens = [*WORD.findall((text or "").lower()), None]
        expected = sum(np.log10((counts[w] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))) for w in tokens)
        assert by_id[doc_id].base_score == pytest.approx(expected) and by_id[doc_id].n_known == sum(counts[w] > 0 for w in tokens)
    assert class_ngrams.score_texts(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_class_model_learns_word_order(spark):
    """In this made-up language, words of three kinds follow each other in turn, so classes halve the perplexity at least."""
    r = random.Random(9)
    kinds = [[made_up_text(r, lang, 1) + str(i) for i in range(40)] for lang in ("aa", "bb", "aa")]
    texts = [(i, " ".join(r.choice(kinds[k % 3]) for k in range(90)), i % 5 == 0) for i in range(200)]
    found = class_ngrams.score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    tokens = sum(x.n_tokens for x in found)
    assert sum(x.score for x in found) / tokens > sum(x.base_score for x in found) / tokens + np.log10(2)


def test_rare_words_have_learned_classes(spark):
    """Three kinds of 3,000 made-up words follow each other in turn; all words end alike, so only their neighbours tell their kinds."""
    r = random.Random(5)
    texts = [(i, " ".join(f"{3 * r.randrange(3_000) + k % 3}a" for k in range(90)), i % 10 == 0) for i in range(2_500)]
    found = class_ngrams.score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    gain = sum(x.score - x.base_score for x in found) / sum(x.n_tokens for x in found)
    assert gain > np.log10(2.5)


def test_words_may_share_numbers(spark, monkeypatch):
    """With fewer numbers than words, counts stay those of each word, and the classes still help."""
    r = random.Random(6)
    texts = [(i, " ".join(f"{3 * r.randrange(30) + k % 3}a" for k in range(60)), i % 5 == 0) for i in range(150)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")
    own = {x.doc_id: x for x in class_ngrams.score_texts(documents).collect()}
    monkeypatch.setattr(class_ngrams, "MOST_NUMBERS", 80)
    shared = class_ngrams.score_texts(documents).collect()
    assert all(x.base_score == pytest.approx(own[x.doc_id].base_score) and x.n_known == own[x.doc_id].n_known for x in shared)
    assert sum(x.score for x in shared) > sum(x.base_score for x in shared)


def test_neighbours(spark):
    r = np.random.default_rng(2)
    vectors = [(i, r.normal(size=16).tolist()) for i in range(300)] + [(1000 + i, [1.0] * 16) for i in range(40)]
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [float("nan")] * 16), (2030, [None] * 16), (None, [1.0] * 16), (2040, [])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), 10, 5).collect()
    matrix, ids = np.array([v for _, v in vectors], np.float32).astype(float), np.array([i for i, _ in vectors])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for i in np.flatnonzero(ids % 10 == 0):
        order = [ids[j] for j in np.lexsort((ids, -(matrix @ matrix[i]).round(12))) if j != i][:5]
        own = [x.vec_id for x in sorted((x for x in found if x.query_id == ids[i]), key=lambda x: x.rank)]
        hits += len(set(own) & set(order))
        assert len(own) == 5
    assert hits >= 0.9 * 5 * (ids % 10 == 0).sum()
    assert [x.vec_id for x in found if x.query_id == 1010] == [1000, 1001, 1002, 1003, 1004]


def test_giant_texts_are_encoded_like_others(documents, nothing, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(documents.where("doc_id >= 300"), path, chunk_chars=1_000).cache()
    library, found, texts = pieces.PieceModel(path).library, {}, {}
    for r in pieces.decode_parts(encoded, path).orderBy("doc_id", "part").collect():
        found.setdefault(r.doc_id, []).extend(r.ids or [])
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    for doc_id, text, *_ in rows:
        if doc_id and doc_id >= 300:
            assert found[doc_id] == library.encode(text or "") and texts[doc_id] == (text or "")
    assert encoded.where("part > 5").count() > 0 and pieces.encode_documents(nothing, path).count() == 0


def test_tool_calls(spark):
    # conversation, tools and results are made up
    call = lambda i, name, arguments: (i, name, arguments)
    rows = [(1, 1, "assistant", "hm", [call("b", "add", '{"y": {"$result": "a"}, "x": 1}'), call("a", "add", '{"y":2,"x":1}')], None),
            (1, 2, "tool", "late", None, "b"), (1, 3, "tool", "3", None, "a"), (1, 4, "tool", "?", None, "zz"),
            (1, 5, "assistant", None, [call("c", "add", '{"x": "one"}'), call(None, "nope", "{")], None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                     "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    number = {"type": "integer"}
    found = tool_calls.link_tool_calls(messages, {"add": {"type": "object", "required": ["x", "y"], "properties": {"x": number, "y": number}}})
    events = [(r.kind, r.call_id, r.status) for r in found.orderBy("turn", "step").collect()]
    assert events == [("message", None, "ok"), ("call", "a", "ok"), ("result", "a", "ok"), ("call", "b", "ok"), ("result", "b", "ok"),
                      ("result", "zz", "no call"), ("message", None, "ok"), ("call", "c", "$.y: missing"), ("call", None, "$: not JSON")]
    assert '{"arguments":{"x":1,"y":2},"id":"a","name":"add"}' in {r.record for r in found.collect()}
    assert tool_calls.link_tool_calls(messages.limit(0), {}).count() == 0


def test_references_between_messages(spark):
    # All calls are made up.
    need = lambda *ids: "[" + ",".join(f'{{"$result": "{i}"}}' for i in ids) + "]"
    rows = [(1, turn, "assistant", None, [(call_id, "f", arguments)], None) for turn, call_id, arguments in (
        (1, "a", "{}"), (2, "b", need("a")), (3, "c", need("d", "a")), (4, "d", need("c")), (5, "e", need("gone")))]
    rows += [(2, 9, "assistant", None, [("gone", "f", "{}")], None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                     "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    found = {r.call_id: r.status for r in tool_calls.link_tool_calls(messages, {"f": {}}).where("kind = 'call' and conv_id = 1").collect()}
    assert found == {"a": "no result", "b": "no result", "c": "$: later call d", "d": "no result", "e": "$: no call gone"}


def test_arguments_against_schemas():
    schema = {"type": ["object", "null"], "properties": {
        "n": {"type": "integer", "minimum": 1}, "s": {"type": "string", "pattern": "^a", "minLength": 2, "maxLength": 3},
        "c": {"const": 1}, "e": {"enum": [True, "x"]}, "any": {"anyOf": [{"type": "string"}, {"type": "array", "maxItems": 1}]}}}
    tool_calls.check_schema(schema)
    good = ["null", '{"n": 1.0}', '{"s": "ab"}', '{"c": 1.0, "e": true}', '{"any": "x"}', '{"any": [1]}', "", None]
    bad = ["[]", '{"n": 1.5}', '{"n": true}', '{"n": 0}', '{"s": "ba"}', '{"s": "a"}', '{"s": "abcd"}', '{"c": true}', '{"e": 1}', '{"any": [1, 2]}', '{"any": 1}']
    for text in good + bad:
        value, wrong = tool_calls.parsed(text)
        assert wrong is None and (tool_calls.problem(value, schema) is None) == (text in good), text
    deep = "[" * 100_000 + "]" * 100_000
    assert [tool_calls.parsed(t)[1] for t in ("NaN", "{", '"\\ud800"', deep)] == ["$: not JSON"] * 3 + [tool_calls.TOO_DEEP]
    with pytest.raises(ValueError):
        tool_calls.check_schema({"properties": {"x": {"multipleOf": 2}}})


def test_repeated_rows_each_follow_a_plan(spark):
    rows = [(i % 3, "one two three", "s", i % 2) for i in range(12)] + [(None, "a b", "t", 0)] * 5 + [(9, "w " * 40, "u", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int").repartition(3)
    planned = Counter()
    for r in mixing.plan_mix(documents).collect():
        planned[r.doc_id] += len(r.times)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and Counter(r.doc_id for r in mixed.collect()) == +planned
