"""Jobs over the tweets export: annotation, lengths, words and sentiment per sentence."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions.text import split_space_words, utf16_length
from wordmill.operators.annotation import DocumentAssembler, Finisher, SentenceDetector, Tokenizer
from wordmill.operators.rows import document_rows, sentence_rows, token_rows
from wordmill.operators.entities import EntityChunker, EntityTaggerModel
from wordmill.operators.lookups import (LemmatizerModel, PosTaggerModel, SpellChecker, SpellCheckerModel, StemmerModel,
                                        WordEmbeddingsModel, correct_words)
from wordmill.operators.models import TableModel, join_model
from wordmill.operators.sentiment import LexiconSentimentModel
from wordmill.operators.tagger import SequenceTaggerModel
from wordmill.sinks import files
from wordmill.session import work_path
from wordmill.sources.tables import TWEETS_SCHEMA, dedupe, read_csv_strings, read_table, sql_over_view, tweet_texts


def base_chain() -> list:
    """Document, sentence and token stages."""
    return [DocumentAssembler(), SentenceDetector(), Tokenizer()]


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(id, text)`` row per distinct tweet."""
    return tweet_texts(read_table(spark, data_dir, "tweets"))


def annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    return PipelineModel(base_chain()).transform(texts(spark, data_dir))


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    df = DocumentAssembler().transform(texts(spark, data_dir))
    return document_rows(df, ["id"])


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    df = PipelineModel([DocumentAssembler(), SentenceDetector()]).transform(texts(spark, data_dir))
    return sentence_rows(df, ["id"])


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(annotated(spark, data_dir), ["id"])


def finish_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    finisher = Finisher(inputCols=["sentence", "token"], includeMetadata=True)
    df = finisher.transform(annotated(spark, data_dir))
    return df.select("id", "finished_sentence", "finished_token", "finished_token_metadata")


def array_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token array rendered as casting an array to a string does: ``[a, b]``."""
    df = Finisher(inputCols=["token"]).transform(annotated(spark, data_dir))
    return df.select("id", F.col("finished_token").cast("string").alias("tokens_text"))


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = texts(spark, data_dir)
    return t.select("id", F.char_length("text").cast("int").alias("length"),
                    utf16_length(F.col("text")).cast("int").alias("utf16_length"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    t = texts(spark, data_dir).where(F.col("text").isNotNull())
    lines = t.select("id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    words = lines.select("id", F.col("line_no").cast("int"), F.posexplode(split_space_words(F.col("line"))).alias("word_no", "word"))
    return words.select("id", "line_no", F.col("word_no").cast("int"), "word")


def sentiment_chain(lexicon: DataFrame) -> list:
    return base_chain() + [LexiconSentimentModel.from_lexicon(lexicon)]


def sentence_sentiment_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per sentence with its text, score and label, from a scored frame."""
    rows = df.select(*keys, F.posexplode("sentiment").alias("sentence_idx", "a"),
                     F.col("sentence"))
    return rows.select(
        *keys, F.col("sentence_idx").cast("int"),
        F.get(F.col("sentence"), F.col("sentence_idx"))["result"].alias("sentence"),
        F.col("a.metadata")["score"].cast("int").alias("score"),
        F.col("a.result").alias("sentiment"),
    )


def tweet_sentiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment per sentence of every distinct tweet, with the lexicon table."""
    lexicon = read_table(spark, data_dir, "lexicon")
    scored = PipelineModel(sentiment_chain(lexicon)).transform(texts(spark, data_dir))
    return sentence_sentiment_rows(scored, ["id"])


def entity_chain(gazetteer: DataFrame) -> list:
    """Document, sentence, token, gazetteer tagger and chunker."""
    return base_chain() + [EntityTaggerModel.from_gazetteer(gazetteer), EntityChunker()]


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    gazetteer = read_table(spark, data_dir, "gazetteer")
    df = PipelineModel(base_chain() + [EntityTaggerModel.from_gazetteer(gazetteer)]).transform(texts(spark, data_dir))
    rows = token_rows(df, ["id"], aligned=["ner"])
    return rows.select("id", "sentence_idx", "token_idx", "token", F.col("ner").alias("tag"))


def entity_rows(df: DataFrame, keys: list[str], entities: str = "entities") -> DataFrame:
    """One row per entity: entity_idx, sentence_idx, begin, end, entity, type."""
    rows = df.select(*keys, F.posexplode(entities).alias("entity_idx", "e"))
    return rows.select(
        *keys, F.col("entity_idx").cast("int"),
        F.col("e.metadata")["sentence"].cast("int").alias("sentence_idx"),
        F.col("e.begin").alias("begin"), F.col("e.end").alias("end"),
        F.col("e.result").alias("entity"), F.col("e.metadata")["entity"].alias("type"),
    )


def chunk_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    gazetteer = read_table(spark, data_dir, "gazetteer")
    df = PipelineModel(entity_chain(gazetteer)).transform(texts(spark, data_dir))
    return entity_rows(df, ["id"])


def spelling_model(spark: SparkSession, data_dir: str, annotated_texts: DataFrame) -> SpellCheckerModel:
    """Fit the spelling dictionary on the tweets: word_vectors words with their frequency."""
    words = read_table(spark, data_dir, "word_vectors").select("word")
    return SpellChecker(words).fit(annotated_texts)


def fit_spelling_dictionary(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Words of the fitted dictionary that occur in the tweets, read back from the table saved with the spelling stage."""
    path = model_path or work_path(spark, "spelling-model")
    spelling_model(spark, data_dir, annotated(spark, data_dir)).save(path)
    return SpellCheckerModel.load(path).model_table.where(F.col("freq") > 0)


def correct_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    df = annotated(spark, data_dir)
    checked = spelling_model(spark, data_dir, df).transform(df)
    return token_rows(checked, ["id"], aligned=["checked"]).select("id", "sentence_idx", "token_idx", "token", "checked")


def correct_spelling_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet tokens corrected against the ``dictionary`` table, which may be of any size.

    Each distinct word is corrected once; the corrections are then joined to the token rows. Tokens
    that hold anything but letters take no part in that join, so frequent punctuation cannot crowd it.
    """
    rows = token_rows(annotated(spark, data_dir), ["id"]).select("id", "sentence_idx", "token_idx", "token")
    word = F.when(F.col("token").rlike(r"^\p{L}+$"), F.lower("token"))
    words = rows.select(word.alias("word")).where("word is not null").distinct()
    corrections = correct_words(words, read_table(spark, data_dir, "dictionary"))
    return (rows.withColumn("word", word).join(corrections, "word", "left")
            .select("id", "sentence_idx", "token_idx", "token", F.coalesce("correction", "token").alias("checked")))


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors by a join of the token rows with the vector table on the lower-cased token.

    The vector table is broadcast only below the checked row bound; the join keeps one row
    per token (vector words are unique)."""
    vectors = read_table(spark, data_dir, "word_vectors").select(F.col("word").alias("__w"), F.col("vector"))
    rows = token_rows(annotated(spark, data_dir), ["id"]).withColumn("__w", F.lower("token"))
    dim = F.lit(50)
    joined = join_model(rows, vectors, "__w")
    return joined.select(
        "id", "sentence_idx", "token_idx", "token", F.col("vector").isNotNull().alias("known"),
        F.coalesce(F.col("vector"), F.array_repeat(F.lit(0.0).cast("float"), dim)).alias("vector"),
    )


def tag_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    model = PosTaggerModel.fit_corpus(read_table(spark, data_dir, "tagged_corpus"))
    df = model.transform(annotated(spark, data_dir))
    return token_rows(df, ["id"], aligned=["pos"]).select("id", "sentence_idx", "token_idx", "token", "pos")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    model = LemmatizerModel.fit_corpus(read_table(spark, data_dir, "tagged_corpus"))
    df = model.transform(annotated(spark, data_dir))
    return token_rows(df, ["id"], aligned=["lemma"]).select("id", "sentence_idx", "token_idx", "token", "lemma")


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    df = StemmerModel().transform(annotated(spark, data_dir))
    return token_rows(df, ["id"], aligned=["stem"]).select("id", "sentence_idx", "token_idx", "token", "stem")


def explain_chain(spark: SparkSession, data_dir: str, pos_tagger: TableModel | None = None) -> PipelineModel:
    """Fit the explain chain on the tweets: sentences, tokens, spelling, lemmas, stems, tags.

    Lemmas, stems and tags are taken from the spelling-corrected tokens. ``pos_tagger`` is the stage
    that makes ``pos`` of ``checked``; by default each word gets its most frequent tag."""
    base = PipelineModel(base_chain())
    corpus = read_table(spark, data_dir, "tagged_corpus")
    words = read_table(spark, data_dir, "word_vectors").select("word")
    pipeline = Pipeline(stages=[
        base,
        SpellChecker(words),
        LemmatizerModel.fit_corpus(corpus, inputCol="checked", outputCol="lemma"),
        StemmerModel(inputCol="checked", outputCol="stem"),
        pos_tagger or PosTaggerModel.fit_corpus(corpus, inputCol="checked", outputCol="pos"),
    ])
    return pipeline.fit(texts(spark, data_dir))


def tweet_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    df = explain_chain(spark, data_dir).transform(texts(spark, data_dir))
    rows = token_rows(df, ["id"], aligned=["checked", "lemma", "stem", "pos"])
    return rows.select("id", "sentence_idx", "token_idx", "begin", "end", "token", "checked", "lemma", "stem", "pos")


def tweet_user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: distinct tweets, and their sentences by sentiment label.

    Labels come from the in-row lexicon stage; the only shuffles are the tweet dedupe and
    one aggregate per author, partially aggregated before it shuffles, so a prolific
    author is pre-summed in every task."""
    tweets = read_table(spark, data_dir, "tweets").where(F.col("Tweet_Id").isNotNull())
    per_tweet = dedupe(tweets.select(F.col("Tweet_Id").alias("id"), F.col("Tweet_text").alias("text"), "user_name"), ["id"])
    lexicon = read_table(spark, data_dir, "lexicon")
    scored = PipelineModel(sentiment_chain(lexicon)).transform(per_tweet)
    labels = F.col("sentiment.result")

    def count_of(label: str):
        return F.size(F.filter(labels, lambda x: x == label))

    per_row = scored.select("user_name", count_of("positive").alias("p"), count_of("negative").alias("n"),
                            count_of("neutral").alias("z"))
    return per_row.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum("p").cast("long").alias("positive"),
        F.sum("n").cast("long").alias("negative"), F.sum("z").cast("long").alias("neutral"))


def saved_model_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the tweet sentiment chain, save it with its model tables, load it by path and
    score the tweets with the loaded copy only."""
    path = model_path or work_path(spark, "tweet-sentiment-model")
    lexicon = read_table(spark, data_dir, "lexicon")
    fitted = Pipeline(stages=sentiment_chain(lexicon)).fit(texts(spark, data_dir))
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return sentence_sentiment_rows(loaded.transform(texts(spark, data_dir)), ["id"])


SENTIMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("sentence_idx", T.IntegerType()),
    T.StructField("sentence", T.StringType()), T.StructField("score", T.IntegerType()),
    T.StructField("sentiment", T.StringType()),
])
TOKENS_TEXT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("text", T.StringType()), T.StructField("tokens_text", T.StringType()),
])


def tweet_sentiment(spark: SparkSession, tweets_csv: str, lexicon: DataFrame, out_path: str) -> DataFrame:
    """Read a tweets CSV export (header, every column a string), keep (id, text), label
    every sentence with the lexicon and write the rows as CSV; returns them read back."""
    tweets = read_csv_strings(spark, tweets_csv, TWEETS_SCHEMA)
    view = f"tweets_{uuid.uuid4().hex[:12]}"
    texts = sql_over_view(tweets, view, f"SELECT Tweet_Id AS id, Tweet_text AS text FROM {view} WHERE Tweet_Id IS NOT NULL")
    scored = PipelineModel(sentiment_chain(lexicon)).transform(dedupe(texts, ["id"]))
    files.write_csv(sentence_sentiment_rows(scored, ["id"]), out_path)
    return files.read_csv(spark, out_path, SENTIMENT_SCHEMA)


def csv_sink(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write (id, text, tokens as text) of every distinct tweet as CSV and read it back."""
    out_path = out_path or work_path(spark, "tweets-csv")
    df = Finisher(inputCols=["token"]).transform(annotated(spark, data_dir))
    files.write_csv(df.select("id", "text", F.col("finished_token").cast("string").alias("tokens_text")), out_path)
    return files.read_csv(spark, out_path, TOKENS_TEXT_SCHEMA)


def model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explain job with other models, one row per token: parts of speech and entities come from
    trained taggers that see the sentence, and every token has a word vector."""
    vectors = read_table(spark, data_dir, "word_vectors")
    reports, corpus = (read_table(spark, data_dir, name) for name in ("tagged_reports", "tagged_corpus"))
    explain = explain_chain(spark, data_dir, SequenceTaggerModel.fit_corpus(reports, "pos", inputCol="checked", outputCol="pos", annotatorType="pos"))
    extra = PipelineModel([
        WordEmbeddingsModel(inputCol="checked", outputCol="embeddings").with_table(vectors.select("word", "vector")),
        SequenceTaggerModel.fit_corpus(corpus, "ner"),
    ])
    df = extra.transform(explain.transform(texts(spark, data_dir)))
    rows = token_rows(df, ["id"], aligned=["checked", "lemma", "stem", "pos", "embeddings", "ner"])
    return rows.select("id", "sentence_idx", "token_idx", "token", "checked", "lemma", "stem", "pos",
                       (F.col("embeddings_annotation.metadata")["isOOV"] == "false").alias("known"),
                       F.col("ner").alias("tag"))


# DuckDB SQL over tweets stating what line_lengths returns (one row per distinct Tweet_Id).
LINE_LENGTHS_SQL = """
SELECT DISTINCT Tweet_Id AS id,
       CAST(length(Tweet_text) AS INTEGER) AS length,
       CAST(length(Tweet_text) + length(regexp_replace(Tweet_text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER)
         AS utf16_length
FROM tweets WHERE Tweet_Id IS NOT NULL
"""

# DuckDB SQL over tweets and lexicon stating what the tweet sentiment job returns: sentences
# and tokens by the same patterns, lexicon polarity summed over lower-cased tokens.
TWEET_SENTIMENT_SQL = r"""
WITH t AS (SELECT DISTINCT Tweet_Id AS id, Tweet_text AS text FROM tweets WHERE Tweet_Id IS NOT NULL),
m AS (SELECT id, regexp_extract_all(text, '[^ \t\r\n][^\n]*?(?:[.!?][ \t\r\n]|\n|\z)') AS ms
      FROM t WHERE text IS NOT NULL),
s AS (SELECT id, unnest(generate_series(0, len(ms) - 1)) AS i, unnest(ms) AS raw FROM m),
s2 AS (SELECT id, CAST(i AS INTEGER) AS sentence_idx, rtrim(raw, ' ' || chr(9) || chr(13) || chr(10)) AS sentence FROM s),
tok AS (SELECT id, sentence_idx,
               unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+(?:[''._:@-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]')) AS token
        FROM s2),
sc AS (SELECT tok.id, tok.sentence_idx, sum(coalesce(l.polarity, 0)) AS score
       FROM tok LEFT JOIN lexicon l ON lower(tok.token) = l.word GROUP BY tok.id, tok.sentence_idx)
SELECT s2.id, s2.sentence_idx, s2.sentence, CAST(coalesce(sc.score, 0) AS INTEGER) AS score,
       CASE WHEN coalesce(sc.score, 0) > 0 THEN 'positive' WHEN coalesce(sc.score, 0) < 0 THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM s2 LEFT JOIN sc ON s2.id = sc.id AND s2.sentence_idx = sc.sentence_idx
"""

# DuckDB SQL stating what tweet_user_sentiment returns, built on the sentence labels above.
TWEET_USER_SENTIMENT_SQL = r"""
WITH labels AS (""" + TWEET_SENTIMENT_SQL + r"""),
u AS (SELECT DISTINCT Tweet_Id AS id, user_name FROM tweets WHERE Tweet_Id IS NOT NULL)
SELECT u.user_name,
       CAST(count(DISTINCT u.id) AS BIGINT) AS tweets,
       CAST(count(CASE WHEN labels.sentiment = 'positive' THEN 1 END) AS BIGINT) AS positive,
       CAST(count(CASE WHEN labels.sentiment = 'negative' THEN 1 END) AS BIGINT) AS negative,
       CAST(count(CASE WHEN labels.sentiment = 'neutral' THEN 1 END) AS BIGINT) AS neutral
FROM u LEFT JOIN labels ON u.id = labels.id
GROUP BY u.user_name
"""

# DuckDB SQL over tweets stating what array_to_text returns: all tokens of all sentences in
# order, joined by ', ' inside brackets.
ARRAY_TO_TEXT_SQL = r"""
WITH t AS (SELECT DISTINCT Tweet_Id AS id, Tweet_text AS text FROM tweets WHERE Tweet_Id IS NOT NULL),
m AS (SELECT id, coalesce(regexp_extract_all(text, '[^ \t\r\n][^\n]*?(?:[.!?][ \t\r\n]|\n|\z)'), []) AS ms FROM t)
SELECT id,
       '[' || array_to_string(flatten(list_transform(ms, lambda s: regexp_extract_all(
           rtrim(s, ' ' || chr(9) || chr(13) || chr(10)),
           '[\p{L}\p{N}]+(?:[''._:@-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]'))), ', ') || ']' AS tokens_text
FROM m
"""

# DuckDB SQL over tweets stating what split_words returns: lines at LF; words at single
# spaces after trailing spaces are removed; an empty line is one empty word, an all-space
# line has none.
SPLIT_WORDS_SQL = r"""
WITH t AS (SELECT DISTINCT Tweet_Id AS id, Tweet_text AS text FROM tweets WHERE Tweet_Id IS NOT NULL AND Tweet_text IS NOT NULL),
l AS (SELECT id, string_split(text, chr(10)) AS ls FROM t),
l2 AS (SELECT id, unnest(generate_series(0, len(ls) - 1)) AS line_no, unnest(ls) AS line FROM l),
w AS (SELECT id, line_no,
             CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS ws FROM l2)
SELECT id, CAST(line_no AS INTEGER) AS line_no, CAST(unnest(generate_series(0, len(ws) - 1)) AS INTEGER) AS word_no,
       unnest(ws) AS word
FROM w
"""

# DuckDB SQL naming every token of every distinct tweet: (id, sentence_idx, token_idx, token).
TWEET_TOKENS_SQL = r"""
WITH t AS (SELECT DISTINCT Tweet_Id AS id, Tweet_text AS text FROM tweets WHERE Tweet_Id IS NOT NULL),
m AS (SELECT id, regexp_extract_all(text, '[^ \t\r\n][^\n]*?(?:[.!?][ \t\r\n]|\n|\z)') AS ms FROM t WHERE text IS NOT NULL),
s AS (SELECT id, unnest(generate_series(0, len(ms) - 1)) AS sentence_idx, unnest(ms) AS raw FROM m),
k AS (SELECT id, sentence_idx, regexp_extract_all(rtrim(raw, ' ' || chr(9) || chr(13) || chr(10)),
             '[\p{L}\p{N}]+(?:[''._:@-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]') AS ts FROM s)
SELECT id, CAST(sentence_idx AS INTEGER) AS sentence_idx, CAST(unnest(generate_series(0, len(ts) - 1)) AS INTEGER) AS token_idx,
       unnest(ts) AS token
FROM k
"""

# DuckDB SQL stating what fit_spelling_dictionary returns.
FIT_SPELLING_DICTIONARY_SQL = r"""
WITH tok AS (""" + TWEET_TOKENS_SQL + r"""),
c AS (SELECT lower(token) AS w, count(*) AS n FROM tok GROUP BY lower(token))
SELECT v.word, CAST(c.n AS BIGINT) AS freq FROM word_vectors v JOIN c ON c.w = v.word
"""

# DuckDB SQL stating what tag_parts_of_speech returns: exact word's most frequent tag, else
# the lower-cased word's, else NN; ties to the alphabetically first tag.
TAG_PARTS_OF_SPEECH_SQL = r"""
WITH tok AS (""" + TWEET_TOKENS_SQL + r"""),
e AS (SELECT word AS k, arg_min(pos, (-n, pos)) AS tag FROM
        (SELECT word, pos, count(*) AS n FROM tagged_corpus GROUP BY word, pos) GROUP BY word),
l AS (SELECT lw AS k, arg_min(pos, (-n, pos)) AS tag FROM
        (SELECT lower(word) AS lw, pos, count(*) AS n FROM tagged_corpus GROUP BY lower(word), pos) GROUP BY lw)
SELECT tok.id, tok.sentence_idx, tok.token_idx, tok.token, coalesce(e.tag, l.tag, 'NN') AS pos
FROM tok LEFT JOIN e ON e.k = tok.token LEFT JOIN l ON l.k = lower(tok.token)
"""

# DuckDB SQL stating what lemmatize returns.
LEMMATIZE_SQL = r"""
WITH tok AS (""" + TWEET_TOKENS_SQL + r"""),
l AS (SELECT lw AS k, arg_min(lemma, (-n, lemma)) AS lemma FROM
        (SELECT lower(word) AS lw, lemma, count(*) AS n FROM tagged_corpus WHERE lemma IS NOT NULL
         GROUP BY lower(word), lemma) GROUP BY lw)
SELECT tok.id, tok.sentence_idx, tok.token_idx, tok.token, coalesce(l.lemma, tok.token) AS lemma
FROM tok LEFT JOIN l ON l.k = lower(tok.token)
"""

# DuckDB SQL stating what embed_tokens returns: the vector of the lower-cased token, else
# 50 zeros.
EMBED_TOKENS_SQL = r"""
WITH tok AS (""" + TWEET_TOKENS_SQL + r""")
SELECT tok.id, tok.sentence_idx, tok.token_idx, tok.token, v.vector IS NOT NULL AS known,
       coalesce(v.vector, list_transform(range(50), lambda i: CAST(0 AS FLOAT))) AS vector
FROM tok LEFT JOIN word_vectors v ON v.word = lower(tok.token)
"""
