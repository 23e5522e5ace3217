import os

import pytest
from tokenizers import Tokenizer

from reelhouse.llm.byte_vocabulary import default_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(default_vocabulary_path())
