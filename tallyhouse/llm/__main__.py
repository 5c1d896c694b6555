"""Run a corpus report or cleaning step: ``python -m tallyhouse.llm --help``."""

from tallyhouse import cli
from tallyhouse.llm import reports
from tallyhouse.llm.bpe import decode_ids, encode_texts
from tallyhouse.llm.decontamination import benchmark_matches, drop_contaminated
from tallyhouse.llm.packing import assemble_sequences, place_pieces, token_pieces
from tallyhouse.llm.periodic_runs import collapse_runs, find_runs
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.search import rank_documents
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets

COMMANDS = (
    *cli.reports([reports]),
    benchmark_matches,
    drop_contaminated,
    find_secrets,
    redact_secrets,
    remove_repeats,
    find_runs,
    collapse_runs,
    rank_documents,
    encode_texts,
    decode_ids,
    token_pieces,
    place_pieces,
    assemble_sequences,
)

if __name__ == "__main__":
    cli.main(functions=COMMANDS)
