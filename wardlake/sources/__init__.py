"""Readers, decoders and writers that encapsulate file formats and directory layouts."""
