"""Column expressions: time parsing and calendar keys, exact means, word bands, vector maths."""
