"""Text-corpus operators: quality, deduplication, decontamination, tokens, packing, secrets and archives.

Nothing outside this subpackage imports it.
"""
