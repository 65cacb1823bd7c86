"""End-to-end jobs that read and write directories and can be rerun after an interruption."""
