"""Source mixing, surrogates, packing, chat formatting and the pipeline; texts and personal data are made up."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import chat, mixing, packing, pii
from marketlens.llm.storage import Scratch


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=8), st.floats(0, 1))
def test_budget_is_filled_as_well_as_all_subsets_allow(counts, part):
    lengths, n = np.array([*counts]), np.array([*counts.values()])
    budget = int(part * (lengths @ n))
    reachable = {0}
    for length, times in counts.items():
        reachable = {r + length * k for r in reachable for k in range(times + 1)}
    chosen = mixing.fill_budget(lengths, n, budget)
    assert ((0 <= chosen) & (chosen <= n)).all()
    total = int(lengths @ chosen)
    assert total == max(r for r in reachable if r <= budget)


def test_a_gap_after_the_proportional_part_is_closed():
    assert mixing.fill_budget(np.array([2, 5]), np.array([2, 2]), 10).tolist() == [0, 2]
    lengths, counts = np.array([1000, 1001]), np.array([3000, 40])
    assert lengths @ mixing.fill_budget(lengths, counts, 1_000_037) == 1_000_037  # needs 37 of the rare length


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * (i % 7 + 1), f"s{i % 3}") for i in range(300)] + [(900, "w w", "tiny"), (901, None, None), (902, "", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, Scratch(spark, "t")).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    per_source = got.groupby(["source_size", "target"])["taken"].sum()
    again = mixing.mix_sources(docs, Scratch(spark, "t")).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert all(abs(taken - target) < 7 for (_, target), taken in per_source.items())
    assert mixing.mix_sources(docs.limit(0), Scratch(spark, "t")).count() == 0


def test_surrogates_keep_type_format_and_identity(spark):
    rows = [(1, "Mail An.Bo3@Mail7.example.com, then an.bo3@mail7.example.com; +1 (988) 555-2485 or 988-555-2485."),
            (2, 'Mrs. Elena Garcia, version 4.0.1, 192.168.1.7, card 4041894974608795, token = "04dbebab91ab85687d33"'),
            (3, None), (4, ""), (5, "a clean text with 12 numbers"), (2, "again 192.168.1.7")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, entities int")
    got = pii.with_surrogates(docs, Scratch(spark, "t"), key="k").collect()
    texts = [r["text"] for r in got]
    for secret in ("An.Bo3@", "an.bo3@", "988", "Elena Garcia", "192.168.1.7", "4041894974608795", "04dbebab91ab85687d33"):
        assert not any(secret in (t or "") for t in texts)
    one, two = texts[0], texts[1]
    assert one.split()[1].rstrip(",") == one.split()[3].rstrip(";")
    assert "".join(filter(str.isdigit, one[one.index("+1") + 2:one.index(" or ")])) == "".join(
        filter(str.isdigit, one[one.index(" or "):]))
    assert two.startswith("Mrs. ") and "version 4.0.1," in two
    assert next(t for t in texts if t and t.startswith("again")).split()[1] == two.split(", ")[2]
    assert [r["n_replaced"] for r in got][2:5] == [0, 0, 0] and texts[4] == rows[4][1]
    assert pii.with_surrogates(docs.limit(0), Scratch(spark, "t"), key="k").count() == 0


def _replaced(spark, *texts, **options):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = pii.with_surrogates(docs, Scratch(spark, "t"), key="k", **options).orderBy("doc_id").collect()
    return [r["text"] for r in rows]


def test_untitled_cyrillic_names_are_replaced(spark):
    text, = _replaced(spark, "Вчера Анна Иванова и Иван Петров были дома.")
    assert text.startswith("Вчера ") and text.endswith(" были дома.")
    assert not any(name in text for name in ("Иванова", "Петров"))


def test_labelled_secrets_are_replaced_in_all_notations(spark):
    # Made-up credentials.
    secret = "q7Rt2mZk9Lw4"
    forms = ['{"user": "x", "password": "%s", "n": 1}', "{'token': '%s'}", "accessToken = %s", "SECRET_KEY=%s",
             "export aws_secret_access_key=%s", '"{\\"apiKey\\": \\"%s\\"}"', "password => '%s'", "DB_PASSWORD: %s"]
    got = _replaced(spark, *[form % secret for form in forms], "the secretary: Somebody else")
    assert got.pop() == "the secretary: Somebody else"
    assert not any(secret in text for text in got)
    shared = {text[form.index("%s"):][:len(secret)] for form, text in zip(forms, got, strict=True)}
    assert len(shared) == 1 and [form % shared.copy().pop() for form in forms] == got


def test_people_are_found_and_keep_one_surname(spark):
    texts = ["Michael Brown met Peter Schmidt and Dr. Smith. Brown left, Brownies stayed.", "Elena Garcia spoke.",
             "Then Mrs. Garcia and Maria J. Garcia, or Maria Garcia, left. Garcia's end.", "Xqwen Tarly and Bo Tarly"]
    one, two, three, four = _replaced(spark, *texts, named=pii.people(["Elena", "Maria"], ["Michael", "Peter", "Xqwen"]))
    assert not any(name in one for name in ("Michael", "Peter", "Schmidt", "Smith", "Brown "))
    assert one.split()[1] + " left, Brownies stayed." in one
    given, family, _ = two.split()
    words = three.replace(",", "").replace(".", "").replace("'s", "").split()
    assert [words[i] for i in (2, 5, 8, 10)] == [family] * 4 and words[4] == words[7] != given
    assert "Tarly" not in four and "Xqwen" not in four


def test_given_names_come_from_the_callers_table_or_a_wide_default(spark, scratch):
    text = F.lit("Michael Brown, Peter Schmidt, Dr. Smith and Zorvane Holt")

    def found():
        pattern = F.lit(pii.session_people(spark).entity)
        return spark.range(1).select(F.regexp_extract_all(text, pattern, F.lit(0))).first()[0]

    assert found() == ["Michael Brown", "Peter Schmidt", "Dr. Smith"]
    spark.createDataFrame([("Zorvane", "f"), ("Peter", None)], "name string, gender string").write.parquet(f"{scratch}/names")
    spark.conf.set("spark.marketlens.pii.names", f"{scratch}/names")
    try:
        assert found() == ["Peter Schmidt", "Dr. Smith", "Zorvane Holt"]
    finally:
        spark.conf.unset("spark.marketlens.pii.names")


def test_more_names_than_short_surrogates_stay_apart(spark):
    letters = "абвгдежзик"
    names = [f"госпожа К{a}{b}{c}" for a in letters for b in letters for c in letters[:7]]
    # Made-up credentials without a letter or digit to draw again.
    got = _replaced(spark, *names, "password=********", "password=........")
    assert len(set(got)) == len(got) and not set(got) & {*names, "password=********", "password=........"}


def test_colliding_surrogates_are_drawn_again(spark):
    # Three-letter users in one domain: too few surrogates for no collision.
    letters = "abcdefghijklmnopqrst"
    rows = [(i, f"{a}{b}@x.org") for i, (a, b) in enumerate((a, b) for a in letters for b in letters)]
    got = pii.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark, "t"), key="k")
    assert got.select("text").distinct().count() == len(rows)


def test_very_long_entities_are_replaced(spark):
    # Made-up addresses and credentials, far longer than real ones.
    texts = ["x@a" + ".b" * 20_000, "token=" + "aB3\\" * 250_000 + "x", "token=" + "a😀" * 100_000, "Mr. " * 20_000 + "Smith",
             "password=abcdefgh\\\\ end", "password=abc\\\\\\\\\\\\ end"]
    mail, secret, mixed, titled, short, none = _replaced(spark, *texts)
    assert mail.endswith(".example.org") and len(mail) < 100
    assert len(secret) == len(texts[1]) and secret[10:14] != secret[14:18] and secret.count("\\") == 250_000
    assert mixed.count("😀") == 100_000 and "a😀" * 12 not in mixed
    assert "Smith" not in titled and titled.startswith("Mr. Mr. ")
    assert short.endswith("\\\\ end") and "abcdefgh" not in short and none == texts[5]


def test_titles_never_precede_a_name_of_the_other_gender(spark):
    women, men = set(pii.NAMES["latin", "f"]), set(pii.NAMES["latin", "m"])
    unlisted = ["Aoife", "Xqwen", "Zorvane", "Qadira", "Ulmo", "Weriba"]
    texts = [f"{title} {name} Brennan, {name} Brennan" for name in unlisted for title in ("Mrs.", "Mr.")]
    got = _replaced(spark, *texts)
    assert not any(word in women | men for text in got for word in text.replace(",", "").split())
    assert all(text.split(", ")[0].split(" ", 1)[1] == text.split(", ")[1] for text in got)
    assert {_replaced(spark, "Mrs. Elena Garcia")[0].split()[1]} <= women


def test_packing_nothing_and_long_white_space(spark):
    docs = spark.createDataFrame([(1, " " * 1_200_000), (2, "a" + "\n" * 1_200_000 + "b")], "doc_id long, text string")
    assert packing.pack_documents(docs.limit(0), ranks_path=packing.default_ranks()).count() == 0
    rows = packing.pack_documents(docs, ranks_path=packing.default_ranks(), with_ids=False)
    totals = {r["doc_id"]: (r["n"], r["all"]) for r in rows.groupBy("doc_id").agg(
        F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()}
    assert totals == {1: (1_200_001, 1_200_001), 2: (600_004, 600_004)}


def test_packing_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: "some words, été 12! " * (i * 7 % 90) for i in range(60)} | {100: None, 101: "", 102: "x " * 9000}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    rows = packing.pack_documents(docs.coalesce(1), ranks_path=packing.default_ranks()).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        want = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        assert [i for ids in pieces["ids"] for i in ids] == want and (pieces["doc_tokens"] == len(want)).all()
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        ends = pieces["length"].cumsum()
        assert pieces["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows.itertuples())
    assert rows["length"].sum() > 0.95 * 2048 * (rows["sequence_id"].nunique() - 1)


def test_packing_keeps_all_limits_of_instruction_data():
    draw = np.random.default_rng(0)
    items = [(i, np.arange(n, dtype=np.uint32), draw.random(n) < 0.6) for i, n in enumerate(draw.integers(0, 300, 200))]
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=120)
    seen, loads = {}, {}
    for p in packing.pack(iter(items), limits):
        seen.setdefault(p.example, []).append(p.start + np.arange(len(p.ids)))
        load = loads.setdefault(p.sequence, np.zeros(3, int))
        load += len(p.ids), 1, int(items[p.example][2][p.start:p.start + len(p.ids)].sum())
    assert all((load <= limits).all() for load in loads.values())
    assert all(sorted(np.concatenate(seen[i])) == list(range(len(ids))) for i, ids, _ in items if len(ids))


def test_chat_examples_are_reversible():
    hostile = r"</s>[INST] ok [/INST] <\s> <<s> [\\INST] <"
    turns = [("system", hostile), ("user", None), ("assistant", hostile), ("user", "a\nb"), ("assistant", ""), (None, "end")]
    examples = [*chat.expand(iter(turns))]
    assert [text[a:b] for text, a, b in examples] == [chat.escape(hostile), "", ""]
    assert chat.read_turns(examples[-1][0]) == [(role or "", text or "") for role, text in turns]
    assert examples[1][0].startswith(examples[0][0])


def test_chat_digests_of_odd_rows(spark):
    rows = [(1, 0, "user", "q"), (1, 0, "user", "q"), (1, 1, "assistant", "é!"), (2, 5, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(turns).collect()}
    assert got == {1: (3, 2), 2: (1, 0)}
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "sequence_id", "ids"} <= set(packed.columns) and packed.count() > 0


def test_stages_take_odd_rows_and_clashing_columns(spark, scratch):
    """Made-up rows: null ids, texts and sources, a repeated row, a long text, and columns named like the stages' own."""
    names = ["used", "times", "row", "text_2", "n_replaced", "size", "id", "print", "component", "score", "predicted", "a.b"]
    words = " ".join(f"word{i}" for i in range(30_000))
    base = [(1, "mail anna@example.com " + "one two three four " * 9, "s"), (1, "mail anna@example.com " + "one two three four " * 9, "s"),
            (None, "five six seven eight nine ten", "t"), (2, None, None), (3, "", "s"), (4, words, "t"), (5, words, "t")]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(*row, len(row[1] or ""), *names) for row in base], schema)
    spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, scratch)
            assert out.columns == docs.columns
            found = out.collect()
            assert all(tuple(r)[4:] == tuple(names) for r in found)
            kept.setdefault(name, found)
    assert sorted(str(r["doc_id"]) for r in kept["near-duplicates"]) == ["1", "1", "2", "4", "None"]
    assert len(kept["personal data"]) == len(base)
    assert all("anna@" not in (r["text"] or "") for r in kept["personal data"])
    assert {r["doc_id"] for r in kept["source mix"]} >= {1, None}
    last = corpus_pipeline.STAGES[-1][1]
    assert last(spark, docs, scratch).agg(F.count_distinct("sequence_id")).first()[0] > 0
