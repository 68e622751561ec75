"""Detect licence notices with a trained paragraph classifier, using only built-in Spark functions.

A sparse multinomial logistic regression over word unigrams and bigrams predicts a paragraph's licence family, or
`unknown`. Its temperature and the bias of the unknown class are calibrated on held-out examples. A prediction is
accepted only if the paragraph also contains most n-grams of one of that family's templates. If it matches
templates from several families, each family is also scored without the n-grams specific to the others.

The model is a small broadcast table. Only paragraphs with an in-vocabulary word are shuffled, as lists of
feature ids; all others would have the intercepts as their logits and cannot match a template.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.documents import document_key, text_or_empty, join_findings
from shelfline.llm.expressions import create_literal_df, let, total
from shelfline.llm.license_texts import HARD_NEGATIVES, STOP_WORDS, TEMPLATES

UNKNOWN = "unknown"

_WORD = r"[\p{L}\p{N}]+"
_PARAGRAPH_KEYS = ["doc", "block", "number", "is_joined"]
_EXAMPLES_PER_TASK = 10_000
_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0)
_UNKNOWN_CLASS_BIASES = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)
_FEATURE_SCHEMA = "ngram string, feature int, weights array<double>, shares array<double>, owners array<string>, marks array<string>"

type Templates = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` paragraphs are used, with a fifth held out for calibration.

    The vocabulary consists of the template n-grams and the `max_features` most frequent training n-grams.
    """

    max_examples: int = 50_000
    max_features: int = 20_000
    penalty: float = 2e-4
    l1_share: float = 0.5
    iterations: int = 50


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier.

    `features` has one row per `ngram`, with its `feature` id, per-family `weights`, and `shares`, the fraction of
    each template it accounts for. `owners` lists the families whose templates contain it. `marks` lists those for
    which it is a template's marker: the highest-weighted n-gram, preferring ones unique to the family.
    """

    families: tuple[str, ...]
    intercepts: tuple[float, ...]
    template_families: tuple[str, ...]
    features: DataFrame
    temperature: float = 1.0


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _word_pairs(words: Column) -> Column:
    """Pair each `word` with the `following` word, which is null for the last one."""
    return F.arrays_zip(words, F.slice(words, 2, F.size(words))).cast(
        "array<struct<word: string, following: string>>"
    )


def _ngrams_from(word: Column, next_word: Column) -> Column:
    return F.array(word, F.concat(word, F.lit(" "), next_word))


def _ngrams(text: Column) -> Column:
    pairs = F.filter(
        let(_tokenize(text), _word_pairs), lambda pair: ~pair["word"].isin(STOP_WORDS)
    )
    ngrams = F.flatten(
        F.transform(pairs, lambda pair: _ngrams_from(pair["word"], pair["following"]))
    )
    return F.array_distinct(F.array_compact(ngrams))


def _create_labelled_df(spark: SparkSession, texts_by_family: Templates) -> DataFrame:
    rows = [
        (family, text) for family, texts in texts_by_family.items() for text in texts
    ]
    return create_literal_df(spark, rows, "family string, paragraph string")


def generate_training_paragraphs(
    spark: SparkSession, templates: Templates = TEMPLATES, n_variants: int = 40
) -> DataFrame:
    """Generate (`family`, `paragraph`) training examples from the templates and hard negatives.

    Examples are augmented with word dropout and unrelated prose. A few words sampled from a template are not a
    notice, so such fragments are added as further examples of the unknown class.
    """
    variants = _create_labelled_df(
        spark, {**templates, UNKNOWN: HARD_NEGATIVES}
    ).select(
        "family",
        "paragraph",
        F.explode(F.sequence(F.lit(0), F.lit(n_variants - 1))).alias("variant"),
    )
    variant = F.col("variant")

    def hash_bucket(salt: Column, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("paragraph", variant, salt), F.lit(n_buckets)).cast(
            "int"
        )

    words = _tokenize(F.col("paragraph"))
    sampled_words = F.filter(
        words, lambda _, index: hash_bucket(index, 100) >= variant % 4 * 4
    )
    prose = F.when(
        variant % 3 == 1,
        F.lit(list(HARD_NEGATIVES))[hash_bucket(F.lit("prose"), len(HARD_NEGATIVES))],
    )
    fragment = F.concat_ws(
        " and ",
        *[
            words[hash_bucket(F.lit(salt), 1_000) % F.size(words)]
            for salt in ("first", "second")
        ],
    )
    examples = variants.select(
        "family", F.concat_ws(" ", prose, sampled_words).alias("paragraph")
    )
    return examples.union(
        variants.filter(variant % 3 == 0).select(F.lit(UNKNOWN), fragment)
    )


def train(
    examples: DataFrame,
    templates: Templates = TEMPLATES,
    config: TrainingConfig = TrainingConfig(),
) -> LicenseModel:
    """Fit and calibrate the classifier on `family` and `paragraph`. Families without templates are labelled unknown."""
    spark = examples.sparkSession
    families = (UNKNOWN, *templates)
    label = F.greatest(
        F.array_position(F.lit(list(families)), F.col("family")) - 1, F.lit(0)
    ).cast("int")
    shuffled = (
        examples.select(label.alias("label"), "paragraph")
        .dropna()
        .orderBy(F.xxhash64("paragraph"), "label")
    )
    sample = checkpoint(
        shuffled.limit(config.max_examples).withColumn(
            "example", F.monotonically_increasing_id()
        )
    )
    train_df = sample.filter("example % 5 != 0").withColumn(
        "ngrams", _ngrams(F.col("paragraph"))
    )

    template_ngrams = (
        _create_labelled_df(spark, templates)
        .select("family", _ngrams(F.col("paragraph")))
        .collect()
    )
    counts = (
        train_df.select(F.explode("ngrams").alias("ngram")).groupBy("ngram").count()
    )
    top_ngrams = [
        row.ngram
        for row in counts.orderBy(F.desc("count"), "ngram").take(config.max_features)
    ]
    vocabulary = sorted(
        {*top_ngrams, *(ngram for _, ngrams in template_ngrams for ngram in ngrams)}
    )
    intercepts, weights = _fit(train_df, vocabulary, len(families), config)

    weights_by_ngram = dict(zip(vocabulary, weights, strict=True))
    owners = {
        ngram: sorted({family for family, ngrams in template_ngrams if ngram in ngrams})
        for ngram in vocabulary
    }

    def select_marker_ngram(family: str, ngrams: list[str]) -> str | None:
        label = families.index(family)
        return max(
            ngrams,
            key=lambda ngram: (
                owners[ngram] == [family],
                weights_by_ngram[ngram][label],
            ),
            default=None,
        )

    markers = [
        (family, select_marker_ngram(family, ngrams))
        for family, ngrams in template_ngrams
    ]
    rows = [
        (
            ngram,
            feature_id,
            weights[feature_id],
            [(ngram in ngrams) / max(len(ngrams), 1) for _, ngrams in template_ngrams],
            owners[ngram],
            sorted({family for family, marker in markers if ngram == marker}),
        )
        for feature_id, ngram in enumerate(vocabulary)
    ]
    features = create_literal_df(spark, rows, _FEATURE_SCHEMA)
    model = LicenseModel(
        families,
        intercepts,
        tuple(family for family, _ in template_ngrams),
        checkpoint(features),
    )
    return _calibrate(model, sample.filter("example % 5 = 0"))


def _fit(
    examples: DataFrame, vocabulary: list[str], n_families: int, config: TrainingConfig
) -> tuple[tuple[float, ...], list[list[float]]]:
    n_examples, n_labels = examples.agg(F.count("*"), F.count_distinct("label")).first()
    if n_labels < n_families:
        raise ValueError(
            "every family, and the unknown class, needs examples to learn from"
        )
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="ngrams", outputCol="features", binary=True
    )
    vectors = (
        encoder.transform(examples)
        .select("label", "features")
        .repartition(n_examples // _EXAMPLES_PER_TASK + 1)
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=config.penalty,
        elasticNetParam=config.l1_share,
        maxIter=config.iterations,
        standardization=False,
    ).fit(vectors)
    return (
        tuple(regression.interceptVector.toArray().tolist()),
        regression.coefficientMatrix.toArray().T.tolist(),
    )


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class bias that minimise log loss."""
    trials = (
        _score_paragraphs(examples, ["example", "label"], model)
        .withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
        .withColumn("shift", F.explode(F.lit(list(_UNKNOWN_CLASS_BIASES))))
    )
    shifted = F.transform(
        "logits",
        lambda logit, label: F.when(label == 0, logit + F.col("shift")).otherwise(
            logit
        ),
    )
    loss = -F.log(_softmax(shifted, F.col("temperature"))[F.col("label")] + 1e-12)
    losses = trials.groupBy("temperature", "shift").agg(
        F.round(F.avg(loss), 9).alias("loss")
    )
    best = losses.orderBy("loss", "temperature", "shift").first()
    if best is None:
        return model
    unknown_intercept, *other_intercepts = model.intercepts
    return replace(
        model,
        intercepts=(unknown_intercept + best.shift, *other_intercepts),
        temperature=best.temperature,
    )


def _softmax(logits: Column, temperature: Column) -> Column:
    def normalise(exp_logits: Column) -> Column:
        return let(
            total(exp_logits, "double"),
            lambda exp_sum: F.transform(exp_logits, lambda x: x / exp_sum),
        )

    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda x_max: F.transform(
                values, lambda x: F.exp((x - x_max) / temperature)
            ),
        )

    return let(let(logits, exponentiate), normalise)


def _logits(model: LicenseModel, condition: Column) -> Column:
    """Compute per-family logits by summing the intercept and the `weights` of features that satisfy `condition`."""
    sums = (
        F.sum(F.when(condition, F.col("weights")[label]).otherwise(0.0))
        for label in range(len(model.families))
    )
    return F.array(
        *[
            weight + intercept
            for weight, intercept in zip(sums, model.intercepts, strict=True)
        ]
    )


def _score_paragraphs(
    paragraphs: DataFrame, keys: list[str], model: LicenseModel
) -> DataFrame:
    """Return `features`, per-family `logits` and per-template `overlaps` for paragraphs with an in-vocabulary word."""
    feature_ids = F.broadcast(model.features.select("ngram", "feature"))
    paragraph_features = (
        paragraphs.select(*keys, _tokenize(F.col("paragraph")).alias("words"))
        .select(*keys, F.inline(_word_pairs(F.col("words"))))
        .join(feature_ids.select(F.col("ngram").alias("word")), "word", "left_semi")
        .select(
            *keys,
            F.explode(_ngrams_from(F.col("word"), F.col("following"))).alias("ngram"),
        )
        .join(feature_ids, "ngram")
        .groupBy(*keys)
        .agg(F.collect_set("feature").alias("features"))
    )
    overlaps = [
        F.sum(F.col("shares")[template_index])
        for template_index in range(len(model.template_families))
    ]
    return (
        paragraph_features.select(
            *keys, F.explode(F.sort_array("features")).alias("feature")
        )
        .join(F.broadcast(model.features), "feature")
        .groupBy(*keys)
        .agg(
            F.collect_list("feature").alias("features"),
            _logits(model, F.lit(True)).alias("logits"),
            F.array(*overlaps).alias("overlaps"),
        )
    )


def _split_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    """Return one row per line, plus one per multi-line `block` with its lines joined and its first line's `number`.

    A line with no words, such as a bare comment marker, ends a block.
    """

    def split_blocks(lines: Column) -> Column:
        def split_at(boundaries: Column) -> Column:
            return F.zip_with(
                F.array_prepend(boundaries, -1),
                F.array_append(boundaries, F.size(lines)),
                slice_block,
            )

        def slice_block(left: Column, right: Column) -> Column:
            return F.struct(
                (left + 1).alias("block"),
                F.slice(lines, left + 2, right - left - 1).alias("lines"),
            )

        return let(
            F.array_compact(
                F.transform(
                    lines, lambda line, index: F.when(~line.rlike(_WORD), index)
                )
            ),
            split_at,
        )

    joined_block = F.when(
        F.size("lines") > 1, F.array(F.array_join("lines", " "))
    ).otherwise(F.array())
    is_joined = F.col("place") == F.col("n_lines")
    line_number = F.col("block") + F.when(is_joined, 0).otherwise(F.col("place"))
    return (
        docs.select(
            document_key(),
            let(F.split(text_or_empty(), separator), split_blocks).alias("blocks"),
        )
        .select("doc", F.inline_outer("blocks"))
        .select(
            "doc",
            "block",
            F.size("lines").alias("n_lines"),
            F.concat("lines", joined_block).alias("paragraphs"),
        )
        .select(
            "doc",
            "block",
            "n_lines",
            F.posexplode_outer("paragraphs").alias("place", "paragraph"),
        )
        .withColumns({"is_joined": is_joined, "number": line_number})
    )


def _detect_notices(
    scores: DataFrame,
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
) -> DataFrame:
    """Return each `family` that meets both thresholds for a paragraph, with its `probability` and `similarity`.

    A family is predicted from all of the paragraph's features, or after excluding those specific to other matched
    families. Many notices differ by a single word, so the latter requires a marker n-gram that is not shared with
    another family of equal or higher similarity.
    """
    family_names = F.lit(list(model.families))
    family = F.col("family")

    def get_accepted_probability(logits_col: str) -> Column:
        predicted_family = family_names[
            (F.array_position(logits_col, F.array_max(logits_col)) - 1).cast("int")
        ]
        probability = F.array_max(_softmax(F.col(logits_col), F.lit(model.temperature)))
        return F.when(
            predicted_family == family,
            let(probability, lambda p: F.when(p >= min_probability, p)),
        )

    def build_match(overlap: Column, template_family: Column) -> Column:
        return F.struct(
            template_family.alias("family"), F.round(overlap, 6).alias("similarity")
        )

    matches = F.zip_with("overlaps", F.lit(list(model.template_families)), build_match)
    similarity = F.array_max(
        F.filter("matches", lambda m: m["family"] == family)["similarity"]
    )
    closer_matches = F.filter(
        "matches",
        lambda m: (m["family"] != family) & (m["similarity"] >= F.col("similarity")),
    )
    is_retained = F.array_contains("owners", family) | ~F.arrays_overlap(
        "owners", "matches.family"
    )
    is_marker = F.array_contains("marks", family) & ~F.arrays_overlap(
        "owners", "closer"
    )
    return (
        scores.filter(F.round(F.array_max("overlaps"), 6) >= min_similarity)
        .withColumn(
            "matches", F.filter(matches, lambda m: m["similarity"] >= min_similarity)
        )
        .withColumn("family", F.explode(F.array_distinct("matches.family")))
        .withColumn("similarity", similarity)
        .withColumn("closer", closer_matches["family"])
        .withColumn("feature", F.explode(F.sort_array("features")))
        .join(F.broadcast(model.features), "feature")
        .groupBy(*_PARAGRAPH_KEYS, "family")
        .agg(
            F.first("similarity").alias("similarity"),
            F.first("logits").alias("logits"),
            _logits(model, is_retained).alias("own_logits"),
            F.bool_or(is_marker).alias("is_marked"),
        )
        .withColumn(
            "probability",
            F.coalesce(
                get_accepted_probability("logits"),
                F.when(F.col("is_marked"), get_accepted_probability("own_logits")),
            ),
        )
        .filter(F.isnotnull("probability"))
    )


def scan(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    separator: str = "\n",
) -> DataFrame:
    """Return `doc_id`, the sorted licence `families` and the supporting `notices` for every input row.

    Text is split into lines on the `separator` regex. Each line is scored, as is each block between blank lines, to
    detect hard-wrapped notices. Either may match several families. A notice contains `paragraph` (the zero-based
    number of its line, or of the block's first line), `family`, `probability` and `similarity` (the fraction of the
    closest template's n-grams present). Texts without a confirmed notice, including null and empty texts, get
    empty arrays. Duplicate rows and null ids are scanned like any other row.
    """
    scores = _score_paragraphs(
        _split_paragraphs(docs, separator), _PARAGRAPH_KEYS, model
    )
    has_line_match = F.bool_or(~F.col("is_joined")).over(
        Window.partitionBy("doc", "block", "family")
    )
    notices = (
        _detect_notices(scores, model, min_probability, min_similarity)
        .repartition("doc")
        .withColumn("in_a_line", has_line_match)
        .filter(~(F.col("is_joined") & F.col("in_a_line")))
    )
    notice = F.struct(
        F.col("number").alias("paragraph"), "family", "probability", "similarity"
    )
    notices_by_doc = notices.groupBy("doc").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
    docs_with_notices = join_findings(docs.select(document_key()), notices_by_doc)
    notices_or_empty = F.coalesce("notices", F.array())
    families = F.sort_array(F.array_distinct(notices_or_empty["family"]))
    return docs_with_notices.select(
        "doc.doc_id", families.alias("families"), notices_or_empty.alias("notices")
    )
