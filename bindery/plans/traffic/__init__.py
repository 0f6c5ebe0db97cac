"""The retailer's monthly product page traffic reports."""
