"""Rendering conversations with text, image, audio and document parts as training text, with built-in functions only.

A turn becomes `<|im_start|>role\\ncontent<|im_end|>\\n`. A visitor flattens its typed parts: text is escaped, and an
attachment becomes a numbered placeholder such as `<|image_2|>`, whose reference and token count are recorded.

Every control string begins with `<|`. Escaping puts a backslash after each `<` that is followed by `|`, a backslash
or the end of its part. No text can then forge a control string, not even across parts, and other text is untouched.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.expressions import let, prefix_sums, total
from shelfline.operators.skew import find_hot_keys

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
SEGMENT_TURNS = 512

_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>\n"
_NEWLINE_IN_ROLE = "<|newline|>"
_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Make a text safe to stand among control strings. Null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`, also on several escaped texts in a row."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def content_part(kind: str, **fields: Column) -> Column:
    """A part of the given type. Fields of `PART_FIELDS` that are not given are null."""
    values = {"type": F.lit(kind), **fields}
    return F.struct(
        *[
            values.get(name, F.lit(None)).cast(cast).alias(name)
            for name, cast in PART_FIELDS.items()
        ]
    )


def _piece(
    n_tokens: Column,
    text: Column | None = None,
    kind: str | None = None,
    uri: Column | None = None,
) -> Column:
    """A stretch of the output: finished `text`, or an attachment of some `kind` that still needs its number."""
    given = {"text": text, "kind": kind, "uri": uri}
    texts = [F.lit(value).cast("string").alias(name) for name, value in given.items()]
    return F.struct(
        *texts,
        n_tokens.cast("bigint").alias("n_tokens"),
        F.lit(False).alias("has_loss")
    )


@dataclass(frozen=True)
class PartVisitor:
    """Says what each type of part turns into. Override a `visit_` method or `count_tokens` to suit another model.

    An attachment whose size is missing or not positive counts as the one token of its placeholder.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    bytes_per_token: int = 4

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A part without a type is text, and one of an unknown type is a `file`."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.attachment("file", part, F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Text stands for itself."""
        text = escape(part["text"])
        return _piece(self.count_tokens(text), text=text)

    def visit_image(self, part: Column) -> Column:
        """An image expands to a token per patch."""
        across, down = (
            F.ceil(F.greatest(part[side], F.lit(0)) / self.patch_pixels)
            for side in ("width", "height")
        )
        return self.attachment("image", part, across * down)

    def visit_audio(self, part: Column) -> Column:
        """Audio expands to a fixed number of tokens per second."""
        frames = part["seconds"] * self.tokens_per_second
        return self.attachment("audio", part, F.when(frames < 2**31, F.ceil(frames)))

    def visit_document(self, part: Column) -> Column:
        """A document expands to a fixed number of tokens per page."""
        return self.attachment(
            "document", part, part["pages"].cast("bigint") * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        """A placeholder that the model's encoder will replace by `n_tokens` tokens."""
        return _piece(F.greatest(n_tokens, F.lit(1)), kind=kind, uri=part["uri"])

    def count_tokens(self, text: Column) -> Column:
        """An estimate from the text's size, for budgeting. The exact count comes from encoding the output."""
        return F.ceil(F.octet_length(text) / self.bytes_per_token)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: tuple[str, ...] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render a table of `conv_id`, `turn`, `role` and `parts`, an array of `content_part`s.

    There is one row per `conv_id` and segment of `segment_turns` turn numbers, so that an endless conversation is
    spread over tasks. Should one segment be flooded with rows of equal number, each of its turns is a row by itself.
    The rows of a conversation, concatenated in the order of `first_turn`, are its text. A row also has:

    - `formatted` and `n_turns`;
    - `loss_spans`: the `start` and `end`, in code points, of each text part of the `loss_roles`;
    - `attachments`: `placeholder`, `type`, `uri`, `start` and expanded `n_tokens` of each, in order;
    - `n_tokens`: the size of the whole, with all placeholders expanded.

    A null role, text or part is empty, and null ids form one conversation. Rows without a turn number come last, in
    a segment of their own. Rows that share a number all stay, repeats included, in the order of their content.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_NEWLINE_IN_ROLE))
    has_loss = F.coalesce(F.col("role").isin(*loss_roles), F.lit(False))
    visited = F.coalesce(F.transform("parts", visitor.visit), F.array())
    content = F.transform(
        visited,
        lambda piece: piece.withField("has_loss", has_loss & F.isnull(piece["kind"])),
    )
    opening = _piece(
        2 + visitor.count_tokens(role),
        text=F.concat(F.lit(_TURN_START), role, F.lit("\n")),
    )
    closing = _piece(F.lit(2), text=F.lit(_TURN_END))
    pieces = F.concat(F.array(opening), content, F.array(closing)).alias("pieces")

    rendered = turns.select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        pieces,
    )
    segments = _collect_segments(rendered).withColumn(
        "pieces", _add_offsets(_number_attachments(F.col("pieces")))
    )
    trained = F.filter("pieces", lambda piece: piece["has_loss"])
    attached = F.filter("pieces", lambda piece: F.isnotnull(piece["kind"]))
    attachments = _fields(
        attached,
        placeholder="text",
        type="kind",
        uri="uri",
        start="start",
        n_tokens="n_tokens",
    )
    return segments.select(
        "conv_id",
        "first_turn",
        "n_turns",
        F.array_join("pieces.text", "").alias("formatted"),
        _fields(trained, start="start", end="end").alias("loss_spans"),
        attachments.alias("attachments"),
        total(F.col("pieces.n_tokens")).alias("n_tokens"),
    )


def _collect_segments(turns: DataFrame) -> DataFrame:
    """Put the pieces of each segment's turns in a row. Hot segments are found on the key columns alone."""
    key = ["conv_id", "segment"]
    first_turn = F.min("turn").alias("first_turn")
    hot = find_hot_keys(turns, key)
    is_flooded = hot.matches() if hot else F.lit(False)
    pieces = F.flatten(
        F.sort_array(F.collect_list(F.struct("turn", "pieces")))["pieces"]
    ).alias("pieces")
    gathered = (
        turns.filter(~is_flooded)
        .groupBy(key)
        .agg(first_turn, F.count("*").alias("n_turns"), pieces)
    )
    return gathered.union(
        turns.filter(is_flooded).select(*key, "turn", F.lit(1), "pieces")
    )


def _number_attachments(pieces: Column) -> Column:
    """Give the attachments their placeholders, counting from 1."""

    def name(piece: Column, number: Column) -> Column:
        placeholder = F.concat(
            F.lit("<|"), piece["kind"], F.lit("_"), number.cast("string"), F.lit("|>")
        )
        return piece.withField("text", F.coalesce(piece["text"], placeholder))

    return F.zip_with(
        pieces,
        prefix_sums(F.transform(pieces, lambda piece: F.isnotnull(piece["kind"]))),
        name,
    )


def _add_offsets(pieces: Column) -> Column:
    """Add the `start` and `end` that each piece has in the output."""

    def place(piece: Column, end: Column) -> Column:
        return piece.withField("start", end - F.length(piece["text"])).withField(
            "end", end
        )

    def place_all(known: Column) -> Column:
        return F.zip_with(
            known,
            prefix_sums(F.transform(known, lambda piece: F.length(piece["text"]))),
            place,
        )

    return let(pieces, place_all)


def _fields(pieces: Column, **sources: str) -> Column:
    return F.transform(
        pieces,
        lambda piece: F.struct(
            *[piece[old].alias(new) for new, old in sources.items()]
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Read the `role` and unescaped `text` of each turn back from the output."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def turn(role: Column, text: Column) -> Column:
        role = unescape(F.replace(role, F.lit(_NEWLINE_IN_ROLE), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.zip_with(roles, texts, turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the model is trained on, unescaped and with nothing in between."""

    def cut(span: Column) -> Column:
        return F.substring(
            formatted,
            (span["start"] + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )

    return unescape(F.array_join(F.transform(loss_spans, cut), ""))
