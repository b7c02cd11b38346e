"""PII detection using regex patterns and a semi-Markov CRF. The entry point is `detection.find_personal_data`."""
