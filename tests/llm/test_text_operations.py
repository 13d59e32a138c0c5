"""Operations on texts against brute force, exact round trips and held-out accuracy."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, context_limits, jobs, language, quality, secret_examples, secret_scan, simhash
from ledgerline.llm.vocabulary import SPLIT_PATTERN, read_ranks

ODD_TEXTS = ["", None, "a" * 20_000, "ab" * 3000, "\n \n  x\t y", "don't WE'll 1234567890", "é" * 999, "漢字仮名交じり文" * 99,
             "x\x1c \x85  y!!! 　 ?", "🙂👩‍👩‍👧" * 9, "aab" * 500 + "b" * 77]


@pytest.fixture(scope="module")
def encoding(ranks_path):
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def test_encoding_equals_the_library_and_round_trips(spark, ranks_path, encoding):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x3000)])) for _ in range(400))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    encoded = byte_bpe.encode_documents(docs, ranks_path, ["doc_id"], check=True).checkpoint()
    for r in encoded.collect():
        assert r.ids == encoding.encode_ordinary(texts[r.doc_id] or "") and r.exact
    back = byte_bpe.decode_documents(encoded, ranks_path, ["doc_id"]).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(texts)}
    for r in byte_bpe.token_digests(docs, ranks_path, ["doc_id"]).collect():
        ids = encoding.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.token_digests(docs.limit(0), ranks_path, ["doc_id"]).count() == 0


def test_length_table(spark, odd_docs, ranks_path, encoding):
    lengths = [len(encoding.encode_ordinary(r.text or "")) for r in odd_docs.collect()]
    table = context_limits.length_table(context_limits.encoded_lengths(odd_docs, ranks_path)).checkpoint()
    found = {r.length: r for r in table.collect()}
    assert {n: r.documents for n, r in found.items()} == Counter(lengths)
    for n, r in found.items():
        kept = sum(min(n, x) for x in lengths)
        assert (r.documents_over, r.tokens_kept, r.tokens_cut) == (sum(x > n for x in lengths), kept, sum(lengths) - kept)
    for r in context_limits.at_limits(table, [0, 7, 100, 10**6]).collect():
        assert r.tokens_kept == sum(min(r.context_limit, x) for x in lengths)
    quantiles = {r.share: r.length for r in context_limits.length_quantiles(table, [0.5, 1.0]).collect()}
    assert quantiles == {0.5: sorted(lengths)[(len(lengths) + 1) // 2 - 1], 1.0: max(lengths)}
    assert context_limits.length_table(context_limits.encoded_lengths(odd_docs.limit(0), ranks_path)).count() == 0


def test_fingerprint_by_definition():
    text = "One two THREE\tfour five  Äther six"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == bits
    assert simhash.fingerprint(b"One two", 4) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("tree_size", [4096, 16])
def test_groups_of_close_fingerprints(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)  # small trees: large buckets are searched in parts
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(8)] + [0]
    values = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(60)]
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    found = {r.doc_id: r.group for r in simhash.near_duplicate_groups(prints, 4, "doc_id").collect()}
    expected = {}
    for i in range(len(values)):
        if i in expected:
            continue
        expected[i], waiting = i, [i]
        while waiting:
            x = waiting.pop()
            for j, v in enumerate(values):
                if j not in expected and (v ^ values[x]).bit_count() <= 4:
                    expected[j] = i
                    waiting.append(j)
    assert found == expected


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.without_near_duplicates(odd_docs, 4, 4)
    assert kept.columns == odd_docs.columns
    prints = [simhash.fingerprint(r.text.encode() if r.text else None, 4) for r in kept.collect()]
    assert len(prints) == len(set(prints)) and all((a ^ b) % 2**64 == 0 or ((a % 2**64) ^ (b % 2**64)).bit_count() > 4
                                                   for a in prints for b in prints)
    assert 0 in prints and simhash.without_near_duplicates(odd_docs.limit(0), 4, 4).count() == 0


def test_languages(spark, data_dir, odd_docs):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = jobs.document_languages(spark, os.path.join(data_dir, "sf0.01"))
    right = found.filter("held_out and lang_pred <> 'und'").join(docs.filter("lang is not null").dropDuplicates(["doc_id"]), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    model = language.train_language_model(docs)
    parts = [docs.filter(F.col("lang") == x).filter("n_chars between 800 and 3000").first().text for x in ("de", "fr")]
    mixed = spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string")
    spans = language.label_languages(mixed, model, ["doc_id"]).first().spans
    assert [s.lang for s in spans] == ["de", "fr"] and abs(spans[0].stop - len(parts[0])) < 40
    odd = language.label_languages(odd_docs, model, ["doc_id", "text"]).collect()
    assert len(odd) == odd_docs.count()
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    unlearned = language.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.label_languages(odd_docs, unlearned, ["doc_id"]).collect()} == {"und"}


def test_best_labels_equal_brute_force():
    def value(scores, labels):
        return sum(row[j] for row, j in zip(scores, labels)) - 20 * sum(a != b for a, b in zip(labels, labels[1:]))

    rng = np.random.default_rng(3)
    tables = [-rng.integers(0, 17, (6, languages)) * 1.0 for languages in (1, 2, 3) for _ in range(100)]
    for scores in tables:
        best = max(value(scores, x) for x in itertools.product(range(scores.shape[1]), repeat=len(scores)))
        assert value(scores, language.best_labels(scores, 20.0)) == best
    # Two passages whose languages gain less than a change each, but more together.
    two = np.array([[0, -3, -8]] * 6 + [[-8, -3, 0]] * 6, float)
    assert language.best_labels(two, 20.0).tolist() == [0] * 6 + [2] * 6


def test_quality(spark, data_dir, odd_docs):
    base = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    found = jobs.document_quality(spark, base).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95
    field = quality.train_quality(odd_docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(odd_docs, field, ["doc_id"]).collect()} == {0.5}


def test_secrets_are_masked_and_numbers_stay(spark):
    # Invented credentials and numbers, made up for this test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'Call it with token = "{key(i)}" and wait for the answer.', "a/b") for i in range(60)]
    rows += [(100 + i, f"Card {4000_0000_0000_0000 + i * 7919} was charged. Revision {key(-i)} fixed it.", "a/c") for i in range(60)]
    rows += [(200, None, None), (201, "", "x"), (None, f'password: "{key(999)}"', None), (3, rows[3][1], "a/b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    masked = secret_scan.mask_secrets(docs, secret_scan.find_secrets(docs))
    assert masked.columns == docs.columns and masked.count() == len(rows)
    for r in masked.collect():
        if r.doc_id is None or r.doc_id < 100:
            assert f'"{secret_scan.MASK}"' in r.text
        elif r.doc_id < 200:
            assert secret_scan.MASK not in r.text
        assert r.n_chars == (None if r.text is None else len(r.text))
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_forest_tells_secrets_from_numbers_in_places_it_has_not_seen(spark):
    """Trained without half of the invented places, judged on these."""
    examples = secret_scan.invented_examples(spark).join(
        secret_examples.invented_findings(spark).select("doc_id", (F.col("doc_id") % 2 == 1).alias("unseen")), "doc_id").checkpoint()
    judged = secret_scan.train_forest(examples.filter("!unseen")).transform(examples.filter("unseen"))
    right, kept, secrets, rows = judged.agg(*(F.count_if(F.expr(c)) for c in ("prediction = 1 and label = 1", "prediction = 1", "label = 1")),
                                            F.count("*")).first()
    assert right / kept > 0.9 and right / secrets > 0.9 and secrets / rows < 0.7  # without the forest all would be masked


def test_secrets_of_every_form(spark):
    # Invented credentials and numbers, made up for this test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    armour = "-----{} RSA PRIVATE KEY-----"
    lines = "\n".join("MIIE" + key(i) + key(-i)[:20] for i in range(9))
    secrets = [
        ("Authorization: Bearer {}", key(1)), ("Authorization: Basic {}", "dXNlcjpwYXNz"), ("We saw {} in the log.", "AKIA" + "Q7" * 8),
        ('aws_access_key_id = "{}"', "AKIA" + "Z3" * 8), ("secret_id: {}", key(2)), ("The access token {} still works.", key(3)),
        ("That access token, which somebody printed, reads {} in full.", key(4)), ("password = {}", "hunter2"), ('"db_password": "{}"', "correct horse"),
        ("PASSWORD={}", "swordfish"), ("My password is {} now.", "hunter22"), ("password: {}", "1234567890123456"), ("postgres://me:{}@host/db", "opensesame"),
        ("backup_password_number_2={}", key(5)), ("Sent {} along.", f"eyJ{key(6)}.eyJ{key(7)}.{key(8)}"),
        ("Keep this:\n{}\nsafe.", f"{armour.format('BEGIN')}\n{lines}\n{armour.format('END')}"), ("Cut off:\n{}\n", f"{armour.format('BEGIN')}\n{lines}")]
    long = "".join(map(key, range(30, 39)))
    secrets += [("password={}", long), ('passphrase: "{}"', "green hills " * 40), ("https://{}@host/x", "user" * 20 + ":" + long),
                ("Many lines: {}", "\n".join([armour.format("BEGIN")] + ["MIIE" + key(i) for i in range(900)]))]
    harmless = ["The secret: patience.", "author = 'Jane Miller'", "max_tokens = 4096", "token = next_token()", "password = ${DB_PASSWORD}",
                f"order_id: {key(10)}", f"Commit {key(11)} is fine.", "Card 4000123412341234 was charged.", "The password is wrong."]
    rows = [(i, form.format(value)) for i, (form, value) in enumerate(secrets)] + [(100 + i, t) for i, t in enumerate(harmless)]
    rows += [(200 + i, f"Revision {key(i + 20)} fixed it. Then {key(i + 400)} came.") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a/b"))
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, secret_scan.find_secrets(docs)).collect()}
    assert masked == {i: secrets[i][0].format(secret_scan.MASK) if i < 100 else t for i, t in rows}
