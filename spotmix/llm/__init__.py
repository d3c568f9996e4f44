"""Training-data operators: near-duplicate removal, language-model scoring,
tokenised files, packing, personal data, licences, mixing, quality and page text."""
