SELECT * FROM verdicts__post_evidence
