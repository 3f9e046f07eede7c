"""Text preparation for language models: identify, deduplicate, decontaminate, scrub, format and mix."""
