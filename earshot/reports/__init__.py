"""Standard business reports and their underlying views."""
