"""Featured deals: vendor reports, book matching and sales performance."""
