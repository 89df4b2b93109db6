SELECT * EXCLUDE (step) FROM processed_numbers WHERE step = 'imputed'
