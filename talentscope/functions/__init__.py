"""Column expressions: text stripping and tokens, field rules, report labels."""
