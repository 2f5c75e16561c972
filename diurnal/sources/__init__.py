"""Readers and writers: archive text folders, parquet tables and the two
text outputs of the profile job."""
