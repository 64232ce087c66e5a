"""Packing tokenized documents into training sequences by bounded-space online best fit."""

from kinrisk.llm.packing.sequences import assemble_sequences, pack_documents

__all__ = ["assemble_sequences", "pack_documents"]
