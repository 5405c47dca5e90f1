"""Chat formatting, page extraction, leaks and text models on made-up rows and held-out labels."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from promoscope.llm import chat_format, decontamination, language_id, main_text, quality


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "\\<|end|>\n<|turn|>assistant\nhi"), (1, 1, "assistant", "a\\\\n<|image:0|>\u00e9"), (1, 2, "assistant", None),
             (2, 0, "us\ner", "x"), (None, 0, None, "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat_format.conversation_digests(chat_format.format_messages(rows.withColumn("parts", chat_format.text_parts()))).collect()
    for row in done:
        own = [t for t in turns if t[0] == row["conv_id"]]
        text = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert len(done) == 3


def test_attachments_become_ordered_placeholders(spark):
    part = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), None,
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, None, None, None, None, 2)]
    row = chat_format.format_messages(spark.createDataFrame([("user", parts), ("user", None)], f"role string, parts array<{part}>")).collect()
    assert row[0]["formatted"] == "<|turn|>user\nsee <|image:0|><|audio:1|><|document:2|><|end|>\n"
    assert [tuple(a) for a in row[0]["attachments"]] == [("image", "a.png", 3), ("audio", "b.wav", 25), ("document", None, 1536)]
    assert row[0]["expanded_tokens"] == 1564 and row[1]["attachments"] == []


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><body><header>Site name</header><nav><a href='/'>Home page</a></nav><article><h1>A &amp; B</h1><p>First <b>bo</b>ld\n text here"
            "<div class='ad-box'>Buy this now</div><p>Second one &lt;p&gt;<form>Your mail</form></article><aside>See also this</aside>"
            "<section id='comments'><p>Nice article, thanks a lot</p></section><footer>All rights</footer><script>var a='<p>x</p>'</script></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain words")] * 2, "page_id long, html string")
    found = main_text.extract_main_text(pages, main_text.fit_region_model(pages)).distinct().collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "A & B First bold text here Second one <p>", 2: "", 3: "", 4: "plain words"}


@pytest.mark.parametrize("page", [
    "<body class='single right-sidebar'><article>{}</article>{}</body>",
    "<body><article class='post category-social'>{}</article>{}</body>",
    "<body><form id='page'><div class='has-sidebar'><main role='main'><div class='with-share'><article>{}</article></div></main>{}</div></form></body>",
    "<body class='no-sidebar'><div>{}</div>{}</body>",
])
def test_layout_and_topic_classes_around_the_main_text_rule_nothing_out(page):
    beside = "<div class='related'><article>Read this too</article></div><div id='comments'><article class='comment'>So nice</article></div>"
    found = main_text.RegionModel({}).extract(page.format("<h1>A title</h1><p>Some longer text of the page<div class='share'>Tell all</div>", beside))
    assert found == "A title Some longer text of the page"


@pytest.mark.parametrize("page", ["<body><nav>Home</nav><article>{}</article></body>", "<body><div>{}</div></body>"])
def test_short_parts_next_to_many_unwanted_tags_stay(page):
    bar = "<div class='share'>" + "<a href='#'><i></i></a>" * 30 + "</div>" + "<button>Go</button>" * 30
    found = main_text.RegionModel({}).extract(page.format(f"<h1>A short title</h1>{bar}<p>{'word ' * 50}</p>{bar}<p>The end</p>"))
    assert found == f"A short title {'word ' * 50}The end"


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [(i, " ".join(f"k{i}w{j}" for j in range(n))) for i, n in enumerate((12, 30, 80))] + [(7, None), (8, " ")]
    noise = " ".join(f"n{j}" for j in range(200))
    changed = " ".join("other" if j % 5 == 4 and j < 24 else w for j, w in enumerate(items[1][1].split()))
    docs = [(1, f"{noise} {items[0][1].upper()}, {noise}"), (2, f"{noise} {changed} {noise}"), (3, items[2][1]), (4, noise), (5, None), (6, ""), (7, noise + " k1w1 k1w2 k1w3")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    marked = decontamination.mark_leaks(table, spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in marked.collect()} == {1: [0], 2: [1], 3: [2], 4: [], 5: [], 6: [], 7: []}
    assert decontamination.mark_leaks(table, spark.createDataFrame([], "item_id long, text string")).where("size(leaks) > 0").count() == 0


def test_short_copies_of_common_words_are_found_next_to_rare_ones(spark):
    common = [f"c{j}" for j in range(12)]
    docs = [(i, " ".join(sorted(common, key=lambda w: hashlib.md5(f"{i}{w}".encode()).digest()))) for i in range(300)]
    docs += [(1000 + i, " ".join([*(f"a{i}r{j}" for j in range(40 + i)), *common, *(f"b{i}r{j}" for j in range(40))])) for i in range(8)]
    marked = decontamination.mark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame([(5, " ".join(common))], "item_id long, text string"))
    found = {r["doc_id"] for r in marked.where("size(leaks) = 1").collect()}
    in_order = {i for i, text in docs if decontamination.common_subsequence(common, text.split()) >= 0.7 * len(common)}
    assert found == in_order and found >= {1000 + i for i in range(8)}


def test_common_subsequence():
    assert decontamination.common_subsequence(list("abcbdab"), list("bdcaba")) == 4


@pytest.fixture(scope="module")
def documents(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/documents.parquet")


def test_languages_of_held_out_documents(spark, documents):
    model = language_id.fit_language_model(documents.where("doc_id % 4 <> 2"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", None)], "doc_id long, text string, lang string")
    rows = language_id.predict_language(documents.where("doc_id % 4 = 2").select("doc_id", "text", "lang").unionByName(odd), model).collect()
    assert all(r["lang_pred"] == "und" for r in rows if r["doc_id"] < 0)
    known = [r for r in rows if r["lang"]]
    assert sum(r["lang"] == r["lang_pred"] for r in known) > 0.97 * len(known)


def test_quality_of_held_out_documents(spark, documents, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    model = quality.fit_quality_model(documents, labels.where("doc_id % 5 <> 0"))
    scored = quality.score_quality(documents, model).join(labels.where("doc_id % 5 = 0"), "doc_id").toPandas()
    good, bad = scored[scored["quality"] == 1]["score"], scored[scored["quality"] == 0]["score"]
    assert good.median() > 0.9 and bad.median() < 0.3 and scored["score"].between(0, 1).all()
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert quality.score_quality(empty, model).select(F.count_distinct("score")).first()[0] == 1


def test_quality_network_learns_outside_the_driver(spark, documents, medium_dir, monkeypatch):
    def here(*_):
        raise AssertionError("the sample reached the driver")

    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.toPandas", here)
    model = quality.fit_quality_model(documents, spark.read.parquet(f"{medium_dir}/labels.parquet"))
    assert model.vectors.shape == (2 * quality.TERMS, quality.DIMENSIONS)
    assert len(model.centre) == 2 * quality.DIMENSIONS


def test_quality_model_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality_model(documents, labels)
    assert quality.score_quality(documents.limit(5), model).where("score between 0 and 1").count() == 5
