"""Apply one training-text operator to a Parquet table, and write its result to a folder that does not exist yet."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starsift.llm import (
    chat,
    embeddings,
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    repeats,
    secrets,
    urls,
)
from starsift.session import build_session
from starsift.sources import files


def _read_json(df: DataFrame, path: str):
    return json.loads(files.read_text(df.sparkSession, path))


def _filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    rules = (
        [quality.Rule(**rule) for rule in _read_json(docs, args.rules)]
        if args.rules
        else quality.RULES
    )
    return quality.keep_good(
        docs,
        rules,
        _read_json(docs, args.stop_words) if args.stop_words else quality.STOP_WORDS,
    )


def _classify_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block each page using site rules, falling back to URL keywords."""
    rules = (
        [urls.SiteRule(**rule) for rule in _read_json(pages, args.rules)]
        if args.rules
        else ()
    )
    return urls.judge_urls(pages, rules)


def _redact_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace passwords, keys and tokens with a placeholder."""
    return secrets.redact_secrets(docs)


def _sanitize(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Mask personal data, and the terms that would give it away."""
    return pii.sanitise_documents(docs, pii.Policy(max_disclosure=args.max_disclosure))


def _drop_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of word shingles, keeping one per cluster."""
    return jaccard.drop_near_duplicates(docs, args.width, args.threshold)


def _remove_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove every long substring that occurs more than once."""
    return repeats.without_repeats(docs, args.min_length)


def _find_repeat_groups(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List long repeated substrings with the location of each occurrence."""
    return repeats.repeat_groups(docs, args.min_length)


def _cluster_embeddings(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cluster embeddings by cosine similarity."""
    return embeddings.embedding_classes(vectors, args.threshold)


def _format_chats(messages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Link, order and validate tool calls, and serialize each message as canonical JSON."""
    formatted_df = chat.format_chats(
        messages, _read_json(messages, args.tools) if args.tools else None
    )
    return chat.transcripts(formatted_df) if args.transcripts else formatted_df


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Upsample or downsample documents to match the source weights."""
    mixture = mixing.Mixture(
        _read_json(docs, args.weights), args.volume, args.max_epochs, args.seed
    )
    return mixing.mix_documents(docs, mixture)


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences that preserve the source mixture."""
    segments_df = packing.pack_documents(
        docs, args.tokenizer, args.end_id, args.window, grain=args.grain, seed=args.seed
    )
    return packing.assemble_sequences(segments_df, args.window, args.pad_id)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m starsift.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless Spark's own settings name one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[DataFrame, argparse.Namespace], DataFrame],
        columns: str = "doc_id, text",
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help=f"a Parquet table with {columns}")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_option = add_command("keep-good", _filter_quality)
    add_option(
        "--rules",
        help='a JSON file like [{"measure": "n_words", "least": 50}], in place of the built-in rules',
    )
    add_option(
        "--stop-words",
        help="a JSON file with a list of function words, in place of the built-in one",
    )
    add_option = add_command("judge-urls", _classify_urls, "page_id, url")
    add_option(
        "--rules",
        help='a JSON file like [{"verdict": "block", "host": "example.com", "path": "/ads/"}]',
    )
    add_command("redact-secrets", _redact_secrets)
    add_option = add_command("sanitise", _sanitize)
    add_option(
        "--max-disclosure",
        type=float,
        default=pii.Policy.max_disclosure,
        help="from 0 (nothing) to 1 (identifies)",
    )
    add_option = add_command("drop-near-duplicates", _drop_near_duplicates)
    add_option("--width", type=int, default=5, help="words in a shingle")
    add_option(
        "--threshold",
        type=float,
        default=0.8,
        help="the least Jaccard similarity of a link",
    )
    for name, handler in (
        ("remove-repeats", _remove_repeats),
        ("repeat-groups", _find_repeat_groups),
    ):
        add_command(name, handler)(
            "--min-length", type=int, default=200, help="the fewest bytes of a repeat"
        )
    add_option = add_command(
        "embedding-classes", _cluster_embeddings, "vec_id, embedding"
    )
    add_option(
        "--threshold", type=float, default=0.95, help="the least cosine of a link"
    )
    add_option = add_command("format-chats", _format_chats, "conv_id, turn, role, text")
    add_option(
        "--tools",
        help="a JSON file that maps tool names to the JSON Schemas of their arguments",
    )
    add_option(
        "--transcripts",
        action="store_true",
        help="write conversations instead of single messages",
    )
    add_option = add_command("mix", _mix, "doc_id, text, source")
    add_option(
        "--weights",
        required=True,
        help='a JSON file like {"books": 3, "web": 1}; other sources give nothing',
    )
    add_option(
        "--volume",
        type=float,
        default=mixing.Mixture.volume,
        help="words of the mix per word of the input",
    )
    add_option(
        "--max-epochs",
        type=float,
        default=mixing.Mixture.max_epochs,
        help="how often a source may be seen",
    )
    add_option("--seed", type=int, default=0)
    add_option = add_command("pack", _pack, "doc_id, text, source")
    add_option("--tokenizer", required=True, help="a file of the tokenizers library")
    add_option(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    add_option(
        "--pad-id", type=int, default=0, help="the id that fills the last window"
    )
    add_option("--window", type=int, default=2048, help="tokens in a sequence")
    add_option(
        "--grain",
        type=int,
        default=1,
        help="a source sends multiples of this many tokens",
    )
    add_option("--seed", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Fail fast if the output path exists; existing output is never overwritten."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.run(spark.read.parquet(args.input), args).write.parquet(
        args.output, compression="zstd"
    )
