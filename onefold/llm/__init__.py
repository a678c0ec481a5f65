"""Text corpus preparation for language model training. See README.md in this package for an overview."""

from onefold.llm.decontamination import drop_contaminated, find_contamination
from onefold.llm.embedding_dedup import group_similar_embeddings
from onefold.llm.filter_audit import audit_filters, posting_lists
from onefold.llm.jaccard import drop_near_duplicates, group_near_duplicates
from onefold.llm.licenses import Phrase, scan_licenses
from onefold.llm.packing import pack_documents, padded_sequences
from onefold.llm.periodic_runs import find_periodic_runs
from onefold.llm.pii import replace_personal_data, sanitize
from onefold.llm.quality import drop_low_quality, fit_quality_model, score_quality
from onefold.llm.sharding import assign_shards
from onefold.llm.substring_dedup import remove_repeated_passages
from onefold.llm.token_counts import count_tokens
from onefold.llm.token_files import read_token_files, write_token_files
from onefold.llm.token_format import TokenFile

__all__ = [
    "Phrase",
    "TokenFile",
    "assign_shards",
    "audit_filters",
    "count_tokens",
    "drop_contaminated",
    "drop_low_quality",
    "drop_near_duplicates",
    "find_contamination",
    "find_periodic_runs",
    "fit_quality_model",
    "group_near_duplicates",
    "group_similar_embeddings",
    "pack_documents",
    "padded_sequences",
    "posting_lists",
    "read_token_files",
    "remove_repeated_passages",
    "replace_personal_data",
    "sanitize",
    "scan_licenses",
    "score_quality",
    "write_token_files",
]
