SELECT * FROM standardised
