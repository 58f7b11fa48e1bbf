"""Structured Streaming jobs over landed files: each micro-batch is written idempotently
(overwriting its own epoch folder), the checkpoint records progress, and a restart resumes
where the last committed batch ended."""
