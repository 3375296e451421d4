neg::FLOAT AS neg, neu::FLOAT AS neu, pos::FLOAT AS pos, compound::FLOAT AS compound
