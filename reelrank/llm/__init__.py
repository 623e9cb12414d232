"""Corpus preparation for language-model training: duplicates, languages, licences, secrets,
leaked benchmarks, quality, language-model scores and packed token sequences."""
