"""Plans for the mailbox that receives reports and verification codes."""
