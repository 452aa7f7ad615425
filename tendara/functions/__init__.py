"""Column expressions: request-body fields, validation rules, scores and money."""
