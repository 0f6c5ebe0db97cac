"""Price promotions, as planned in the promotion workbook."""
